"""Test license detection on real-world notice wording. The copyright holders are fictional."""

import re

from postlens.llm import queries
from postlens.llm.__main__ import main
from postlens.llm.license_rules import RULES, SENTENCE_PATTERNS
from postlens.llm.licenses import scan_licenses
from tests.helpers import session_options
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_table_rows,
)

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software without restriction:"""
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in\nall copies of the Software."
BSD = """ * Copyright (c) 2011 Made-Up Widgets. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither the name of the holder nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission."""
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

NOTICES = [
    (f"{MIT_GRANT}\n\n{MIT_NOTICE}", ["MIT"], "permissive"),
    (f"{MIT_NOTICE}\n\n{MIT_GRANT}", [], None),
    (
        f"{MIT_GRANT}\n\nThis permission does not extend to companies. {MIT_NOTICE}",
        [],
        None,
    ),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Copyright 2020 Made-Up. All Rights Reserved.\nLicensed under Apache-2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("RELEASED   UNDER THE mit LICENCE", ["MIT"], "permissive"),
    ("Distributed under GPLv3", ["GPL-3.0"], "copyleft"),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "Released under CC0. Photos are shared under CC BY-NC-ND 3.0!",
        ["CC-BY-NC-ND-3.0", "CC0-1.0"],
        "non-commercial",
    ),
    (
        f"{make_random_text(1, 30_000)}\nAll rights reserved",
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    ("SPDX-License-Identifier: MIT AND GPL-2.0", ["GPL-2.0", "MIT"], "copyleft"),
    (
        "SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)",
        ["BSD-3-Clause", "GPL-2.0"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: LGPL-2.1-or-later OR ISC OR MIT",
        ["ISC", "LGPL-2.1-or-later", "MIT"],
        "copyleft",
    ),
    (
        "Dual-licensed under the MIT License or the Apache License 2.0.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Released under the ISC License by Made-Up Widgets and MIT.",
        ["ISC"],
        "permissive",
    ),
    ("This file is not licensed under the MIT License.", [], None),
    ("This file isn't licensed under the MIT License or the GPL.", [], None),
    (
        "It may not be distributed under the GPL, and hasn’t been released under CC0.",
        [],
        None,
    ),
    ("This text isn't in the public domain.", [], None),
    ("They studied at MIT and lost a driving licence. Er kommt mit.", [], None),
    *((text, [], None) for text in EDGE_CASE_TEXTS),
]


def test_detects_licenses_by_sentence_sequence(spark):
    rows = [*enumerate(text for text, _, _ in NOTICES), (None, GPL), (None, GPL)]
    results = scan_licenses(
        documents(spark, rows, found="f", licenses="l", sentence_ids="s")
    ).collect()
    rows_with_id = sorted(row for row in results if row.doc_id is not None)
    assert [(row.licenses, row.terms) for row in rows_with_id] == [
        notice[1:] for notice in NOTICES
    ]
    assert [row.licenses for row in results if row.doc_id is None] == [
        ["GPL-2.0-or-later"]
    ] * 2
    assert (rows_with_id[2].sentence_ids, rows_with_id[2].n_unknown) == (
        ["mit-grant", "unknown", "mit-notice"],
        1,
    )
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rules_reference_defined_sentence_patterns():
    assert {
        name for rule in RULES for name in re.findall("[^ +?]+", rule.sentences)
    } <= SENTENCE_PATTERNS.keys()


def test_query_detects_all_license_notices_without_python_udfs(spark, large_snapshot):
    notice_by_license = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    result_df = queries.license_scan(spark, large_snapshot)
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert dict(result_df.select("doc_id", "licenses").collect()) == {
        row["doc_id"]: [
            license_id
            for license_id, notice in notice_by_license.items()
            if notice in row["text"]
        ]
        for row in read_table_rows(large_snapshot, "documents")
    }


def test_cli_writes_query_result(spark, small_snapshot, tmp_path):
    with session_options(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(["license_scan", small_snapshot, str(tmp_path / "found.parquet")])
    assert len(read_table_rows(str(tmp_path), "found")) == len(
        read_table_rows(small_snapshot, "documents")
    )
