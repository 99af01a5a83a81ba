"""Licence notices in usual wordings, some close to the trained examples. All texts here are made up for the tests."""

from __future__ import annotations

import pytest

from caudal.llm import licenses
from tests.llm.corpus import documents, prose

NAMED = {
    "apache": ["SPDX-License-Identifier: Apache-2.0", "This project uses the Apache License 2.0.", "# Available under the Apache License, Version 2.0",
               'Licensed under the Apache\nLicense, Version 2.0 (the "License");\nyou may not use this file except\nin compliance with the License.'],
    "mit": ["// SPDX-License-Identifier: MIT", "This library is distributed under the MIT license.", "Code: MIT License",
            "Permission is hereby granted, free of\ncharge, to any person obtaining a copy\nof this software"],
    "gpl": ["SPDX-License-Identifier: GPL-3.0-or-later", "This program is free software under the GNU General Public License v3.",
            "You may copy it under the terms of the GNU General Public License."],
    "lgpl": ["This module is covered by the GNU Lesser General Public License.", "SPDX-License-Identifier: LGPL-2.1-only"],
    "agpl": ["The server is published under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "bsd": ["SPDX-License-Identifier: BSD-3-Clause", "Use of this source code is governed by a BSD-style license.", "Available under the BSD license"],
    "mpl": ["SPDX-License-Identifier: MPL-2.0", "The files are subject to the Mozilla Public License, v. 2.0."],
    "cc-by": ["Text available under CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "cc-by-sa": ["All articles are CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0"],
    "cc-by-nc": ["Photos: CC BY-NC 4.0", "under a Creative Commons Attribution-NonCommercial licence"],
    "cc0": ["SPDX-License-Identifier: CC0-1.0", "The data set is dedicated to the public domain."],
    "reserved": ["(c) 2021 Example Ltd. All rights reserved."],
}
OTHERS = ["SPDX-License-Identifier: EPL-2.0", "Licensed under the Artistic License 2.0", "under the terms of the Eclipse Public License",
          "Released under the Unlicense", "This work is licensed under a private agreement", "SPDX-License-Identifier: ISC",
          "The driver's license was issued under the old rules.", "Licensed under the Zlib license", "subject to the terms of the lease",
          "Permission is granted to enter the garden free of charge", "distributed under the bridge in version 2.0 of the play",
          "The general public may use this file at the library"]


@pytest.fixture(scope="module")
def model():
    return licenses.train([prose(i, 12) for i in range(400)] + ["the license plate of this car is under the bridge"] * 3)


def test_usual_wordings_are_named_and_other_licences_are_not(spark, model):
    cases = [(text, family) for family, texts in NAMED.items() for text in texts] + [(text, None) for text in OTHERS]
    rows = [(i, f"{prose(i, 9)}\n\n{text}\n\n{prose(i + 500, 9)}") for i, (text, _) in enumerate(cases)]
    found = {}
    for row in licenses.license_notices(documents(spark, rows), model).collect():
        found.setdefault(row.doc_id, set()).add(row.family)
    right = sum(found.get(i) == {family} for i, (_, family) in enumerate(cases) if family)
    named = sum(map(len, found.values()))
    assert right >= 0.9 * (len(cases) - len(OTHERS)) and right >= 0.9 * named


def test_a_wrapped_notice_is_one_row(spark, model):
    text = f"{prose(1, 9)}\n\n" + NAMED["apache"][-1] + f"\n\n{prose(2, 9)}"
    row, = licenses.license_notices(documents(spark, [(1, text)]), model).collect()
    assert text[row.start:row.end] == NAMED["apache"][-1] and row.family == "apache"


def test_no_documents_give_no_notices(spark, model):
    assert licenses.license_notices(documents(spark, []), model).count() == 0
