"""DataFrame operators: cleaning, features, reports, statistics, segmentation, slices."""
