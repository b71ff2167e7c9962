"""License notices as they stand in files. The headers are the licenses' own;
the code and words around them are made up."""

from __future__ import annotations

import pytest

from saleslens.llm.licenses import scan_licenses

GPL = """/*
 * This program is free software{0} you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation{1} either version {2} of the License, or
 * (at your option) any later version.
 */"""
LGPL = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""
AGPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BETWEEN = "\n" + " ".join(f"word{i}" for i in range(200)) + "\n"

CASES = {
    "gpl 2": (GPL.format(";", ";", 2), ["GPL-2.0-or-later"]),
    "gpl 3": (GPL.format(":", ",", 3), ["GPL-3.0-or-later"]),
    "lgpl": (LGPL, ["LGPL-2.1-or-later"]),
    "agpl": (AGPL, ["AGPL-3.0-or-later"]),
    "two versions": (GPL.format(";", ";", 2) + BETWEEN + GPL.format(":", ",", 3), ["GPL-2.0-or-later", "GPL-3.0-or-later"]),
    "bsd 2": (BSD, ["BSD-2-Clause"]),
    "bsd 3": (BSD + THIRD, ["BSD-3-Clause"]),
    "spdx": ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint x;", ["GPL-2.0-only", "MIT"]),
    "spdx in a comment": ("/* SPDX-License-Identifier: BSD-3-Clause */ int x;", ["BSD-3-Clause"]),
    "spdx before words": ("SPDX-License-Identifier: MIT is what we use", ["MIT"]),
    "spdx and notice": ("# SPDX-License-Identifier: MIT\n# Released under the MIT License", ["MIT"]),
    "none": ("The license of the software is free to choose, either version will do." + BETWEEN, []),
    "null": (None, []),
    "empty": ("", []),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, text) for i, (text, _) in enumerate(CASES.values())]
    got = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    return dict(zip(CASES, (got[i] for i in range(len(rows))), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_licenses(found, case):
    assert found[case] == CASES[case][1]
