import pytest

from tests.builders import frame, values
from tests.llm.corpora import create_documents_df, generate_text
from tests.llm.test_revisits import full, revisit
from waitlake.llm.cli import main
from waitlake.llm.queries import TABLES

ROWS = [
    (1, generate_text(1, 60), "en", "web"),
    (2, generate_text(1, 60), "en", "web"),
    (3, generate_text(3, 3000, "qua ji fo"), "en", "books"),
    (4, "12 34", None, "web"),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    create_documents_df(spark, ROWS).write.parquet(f"{input_dir}/docs")
    frame(spark, TABLES["benchmark"], [(1, ROWS[2][1])]).write.parquet(
        f"{input_dir}/items"
    )
    return input_dir


@pytest.mark.parametrize(
    ("command", "condition", "ids"),
    [
        ("language", "true", [1, 2, 3]),
        ("exact-dedup", "true", [1, 3, 4]),
        ("near-dedup", "true", [1, 3, 4]),
        ("substring-dedup", "length(kept) = 0", [1, 2]),
        ("decontaminate --benchmark {}/items", "true", [1, 2, 4]),
        ("resample --target {}/items --count 1", "source = 'books'", [3]),
        ("score", "n_tokens = 61", [1, 2]),
        ("tokens", "n_tokens < 10", [4]),
        ("mix books=1 --share 0.5", "true", [3]),
    ],
)
def test_command_writes_operator_output(
    spark, inputs, tmp_path, command, condition, ids
):
    subcommand, *options = (arg.format(inputs) for arg in command.split())
    main([subcommand, f"{inputs}/docs", f"{tmp_path}/out", *options], spark)
    assert [
        doc_id
        for (doc_id,) in values(
            spark.read.parquet(f"{tmp_path}/out").filter(condition), "doc_id"
        )
    ] == ids


def test_resample_avoid_option_excludes_unwanted_documents(spark, tmp_path):
    # Nonsense words stand in for toxic terms.
    rows = [
        (doc_id, generate_text(doc_id, 50) + " grubwit snorfle blarg" * (doc_id % 2))
        for doc_id in range(60)
    ]
    for name, table_rows in {
        "docs": rows,
        "good": rows[::2],
        "bad": rows[1::2],
    }.items():
        create_documents_df(spark, table_rows).write.parquet(f"{tmp_path}/{name}")
    options = [
        "--target",
        f"{tmp_path}/good",
        "--avoid",
        f"{tmp_path}/bad",
        "--count",
        "60",
    ]
    main(["resample", f"{tmp_path}/docs", f"{tmp_path}/out", *options], spark)
    assert values(spark.read.parquet(f"{tmp_path}/out"), "doc_id", "text") == rows[::2]


def test_revisits_are_resolved_from_files(spark, tmp_path):
    # These WARC records are synthetic.
    (tmp_path / "crawl.warc").write_bytes(
        full("f", "a", 1, ['ETag: "1"']) + revisit("r", "a", 2, ['ETag: "1"'])
    )
    main(["revisits", str(tmp_path), f"{tmp_path}/out"], spark)
    assert values(spark.read.parquet(f"{tmp_path}/out"), "record_id", "payload") == [
        ("r", b"f")
    ]


def test_rejects_existing_output_path(spark, inputs):
    with pytest.raises(SystemExit):
        main(["exact-dedup", f"{inputs}/docs", f"{inputs}/docs"], spark)
    assert spark.read.parquet(f"{inputs}/docs").count() == len(ROWS)
