"""Tests for benchmark contamination detection. The questions and the people in them are fictional."""

import pyarrow as pa
import pytest

from matchlake.llm.decontamination import contamination_report, drop_contaminated
from matchlake.llm.templates import tokenize_literal_and_template
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    sentences,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = "{0} buys {1} {2} of rice for {3}. {4} takes {5} {6} from {7}. How many bags can {8} fill with the rest?"
TEMPLATED_ITEM = QUESTION_TEMPLATE.format(
    "Mia", 12, "kg", "$30", "Tom", 2.5, "kg", "Mia", "Mia"
)
PLAIN_ITEM = "Die große Straße am Fluß " + sentences("plain", 4)
SHORT_ITEM = "why is the night sky dark"

# Each case is (document text, ID of the leaked item, whether the item was reparameterised).
CASES = {
    "as it is": (f"{sentences(1, 3)} {TEMPLATED_ITEM} {sentences(2, 3)}", 1, False),
    "filled in anew": (
        QUESTION_TEMPLATE.format(
            "Li Na", "1,200", "lbs", "9 €", "Al", "six", "lbs", "Li Na", "Li Na"
        ),
        1,
        True,
    ),
    "filled in at odds": (
        QUESTION_TEMPLATE.format("Ana", 4, "g", "$1", "Bo", 7, "tons", "Cy", "Di"),
        None,
        None,
    ),
    "shouted": (f"{sentences(3, 2)} {PLAIN_ITEM}".upper(), 2, False),
    "in part": (" ".join(PLAIN_ITEM.split()[3:20]), 2, False),
    "a mere phrase": (" ".join(PLAIN_ITEM.split()[6:15]), None, None),
    "at the end of a long text": (f"{sentences(4, 20_000)} and {PLAIN_ITEM}", 2, False),
    "a short item": (f"ask {SHORT_ITEM}?", 3, False),
    "most of a short item": (SHORT_ITEM.replace("dark", "blue"), None, None),
    "figures": ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 yes it is", None, None),
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    numeric_item = " ".join(map(str, range(50, 66)))
    items = [
        (1, TEMPLATED_ITEM),
        (1, TEMPLATED_ITEM),
        (2, PLAIN_ITEM),
        (3, SHORT_ITEM),
        (4, None),
        (5, ""),
        (None, "yes it is"),
        (6, numeric_item),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def report(spark, benchmark_items):
    docs_df = documents(spark, [text for text, _, _ in CASES.values()])
    return dict(
        zip(
            CASES,
            contamination_report(docs_df, benchmark_items).orderBy("doc_id").collect(),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_report_flags_only_contaminated_documents(report, case):
    _, item_id, reparameterised = CASES[case]
    row = report[case]
    assert (row.contaminated, row.n_items) == ((True, 1) if item_id else (False, 0))
    assert (row.item_id, row.reparameterised) == (item_id, reparameterised)


def test_detects_reparameterised_numeric_questions(spark):
    items = [
        "What is the mean of 3, 7, 12, 15, 22 and 31?",
        "2, 4, 8, 16, 32, 64, 128, 256: what comes next?",
    ]
    expected_by_text = {
        "so what is the mean of 4, 9, 11, 18, 25 and 40? think": (0, 1.0, True),
        "try 1, 3, 9, 27, 81, 243, 729, 2187: what comes next?": (1, 1.0, True),
        "what is the mean of 4, 9, 11, 18, 25 and so on": (None, None, None),
        "we counted 1, 2, 3, 4, 9, 11, 18, 25 and 40": (None, None, None),
    }
    benchmark_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    rows = (
        contamination_report(documents(spark, expected_by_text), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_id, row.coverage, row.reparameterised) for row in rows] == list(
        expected_by_text.values()
    )


def test_replaces_numbers_names_and_units_with_placeholders():
    texts = [
        "Mia ran 3.5km",
        "John Smith ran twenty-two miles",
        "Mia ran 3 laps",
        "She ran 3 km",
    ]
    template_tokens = tokenize_literal_and_template(pa.array(texts))[1].forms.reshape(
        4, 4
    )
    assert (template_tokens == template_tokens[0]).tolist() == [
        [True] * 4,
        [True] * 4,
        [True] * 3 + [False],
        [False] + [True] * 3,
    ]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, benchmark_items):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (20, "clean"),
        (20, "clean"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                (None, TEMPLATED_ITEM),
                (20, TEMPLATED_ITEM),
                (21, PLAIN_ITEM),
                (21, PLAIN_ITEM),
            ],
        )
    )
    expected_df = with_conflicting_columns(documents(spark, clean_rows))
    assert collect_sorted(
        drop_contaminated(docs_df, benchmark_items)
    ) == collect_sorted(expected_df)
    flags = [
        row.contaminated
        for row in contamination_report(docs_df, benchmark_items).collect()
    ]
    assert (len(flags), sum(flags)) == (len(clean_rows) + 4, 4)


def test_handles_empty_inputs(spark, benchmark_items):
    assert contamination_report(documents(spark, []), benchmark_items).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [TEMPLATED_ITEM]), benchmark_items.limit(0)
        ).count()
        == 1
    )
