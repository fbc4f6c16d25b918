"""Tests for licence detection on synthetic notices that are not in the training data."""

import numpy as np
import pytest

from lossdev.llm.documents import read_table
from lossdev.llm.licences import LicenceModel, fit_licences, scan_licences
from lossdev.llm.queries import licence_families
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import data_folder

NOTICES = [
    ("Widgets is open source and comes to you under the MIT licence.", ["MIT"]),
    ("Copyright 2019 Example Ltd. ALL RIGHTS RESERVED.", ["proprietary"]),
    ("© Beispiel GmbH. Alle Rechte vorbehalten.", ["proprietary"]),
    ("Photo by A. Person, CC BY-SA 3.0", ["CC-BY-SA"]),
    ("Photo by A. Person, CC BY 2.0", ["CC-BY"]),
    (
        "Shared under a Creative Commons Attribution-NonCommercial 3.0 Unported license",
        ["CC-BY-NC"],
    ),
    ("See the GNU Lesser General Public License for more details.", ["LGPL"]),
    (
        "You should have received a copy of the GNU General Public License along with this program.",
        ["GPL"],
    ),
    ("The server is covered by the GNU Affero General Public License v3", ["AGPL"]),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD"]),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL"],
    ),
    (
        "# Permission is hereby granted, free of charge, to any person obtaining a\n# copy of this software",
        ["MIT"],
    ),
    (
        f"{prose(1, 30_000)} Licensed under the Apache License, Version 2.0. {prose(2, 99)}",
        ["Apache"],
    ),
    ("Code: MIT License\nData: CC0 1.0 Universal", ["MIT", "public-domain"]),
    ("Released under the Frobnitz Community License, version 3.", []),
    ("This work is licensed under the Eclipse Public License 2.0", []),
    ("The council reserved all the seats for the general public, by permission.", []),
    ("Er kam mit der Bahn, and the Apache were a people of the plains.", []),
]


@pytest.fixture(scope="module")
def model(spark) -> LicenceModel:
    return fit_licences(read_table(spark, data_folder("sf0.001"), "documents"))


def test_detects_reworded_notices_and_leaves_unsupported_licences_unknown(spark, model):
    actual = scan_licences(
        make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(NOTICES)]),
        model,
    ).collect()
    assert [row.licences for row in sorted(actual)] == [
        families for _, families in NOTICES
    ]


def test_probabilities_sum_to_one_and_plain_text_is_classified_as_unknown(model):
    probabilities = model.probabilities(
        [
            b"Released under the MIT License.",
            b"It was the best of times in the city.",
            b"",
        ]
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert probabilities[0, model.classes.index("MIT")] > 0.9
    assert np.all(probabilities[1:, 0] > 0.95)


def test_prediction_without_template_match_is_reported_but_not_confirmed(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "\nintro\nReleased under the License of Apache Software")]
    )
    row = scan_licences(docs_df, model).first()
    assert [(finding.paragraph, finding.family) for finding in row.findings] == [
        (1, "Apache")
    ]
    assert row.licences == []


def test_edge_case_rows_have_no_licences(spark, model):
    result_df = scan_licences(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())), model
    )
    actual = result_df.collect()
    assert [row.licences for row in actual] == [[]] * len(make_edge_case_rows())
    assert {
        (row.n_paragraphs, row.unknown_probability)
        for row in actual
        if row.doc_id in (-1, -2, -3)
    } == {(0, 1)}
    assert_conflicting_columns_preserved(result_df, "findings")


def test_fits_model_on_empty_input(spark):
    model = fit_licences(make_documents_df(spark, []))
    assert scan_licences(make_documents_df(spark, []), model).collect() == []
    assert scan_licences(
        make_documents_df(spark, [(1, "All rights reserved")]), model
    ).first().licences == ["proprietary"]


def test_detects_licence_families_in_sample_documents(spark):
    family_by_marker = {
        "Apache L": "Apache",
        "BY-NC": "CC-BY-NC",
        "GNU G": "GPL",
        "MIT L": "MIT",
        "All rights": "proprietary",
    }
    data_dir = data_folder("sf0.01")
    for row in (
        licence_families(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    ):
        assert row.licences == (
            ",".join(
                family
                for marker, family in family_by_marker.items()
                if marker in row.text
            )
            or "unknown"
        )
