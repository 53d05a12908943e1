"""End-to-end tests for the corpus CLI. All texts, chat turns and toxic terms are synthetic."""

import shlex

import pytest

from motefield.llm.cli import main
from tests.comparison import collect_rows, collect_values
from tests.llm.corpora import generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to ``tmp_path`` and reads the command's ``--out`` dataset, if any."""

    def run_command(command):
        args = shlex.split(command.replace("~", str(tmp_path)))
        assert main(args, spark) == 0
        return (
            spark.read.parquet(args[args.index("--out") + 1])
            if "--out" in args
            else None
        )

    return run_command


def test_cleaning_mixing_and_sharding(data, run):
    texts = [
        generate_text(0, 50),
        generate_text(0, 50),
        generate_text(1, 50),
        generate_text(2, 50),
        generate_text(3, 50),
    ]
    data.write(
        "docs",
        [
            (doc_id, text, "en", "web" if doc_id else "a=b")
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENTS_SCHEMA,
    )
    data.write("items", [("q", generate_text(1, 20))], "item_id string, text string")

    deduplicated_df = run(
        "remove-repeats --docs ~/data/docs.parquet --window 100 --out ~/cut"
    )
    assert [
        len(kept) for _, kept in collect_rows(deduplicated_df, "doc_id", "kept")
    ] == [0, 0, *map(len, texts[2:])]
    run("drop-near-duplicates --docs ~/data/docs.parquet --out ~/distinct")
    decontaminated_df = run(
        "decontaminate --docs ~/distinct --benchmark ~/data/items.parquet --out ~/clean"
    )
    assert collect_values(decontaminated_df, "doc_id") == [0, 3, 4]
    run(
        "mix --docs ~/clean --weights a=b=2 web=1 --share 2 --max-epochs 4 --out ~/mixed"
    )
    sharded_df = run("shard --docs ~/mixed --shards 3 --out ~/shards")
    assert collect_values(sharded_df, "doc_id") == [
        0,
        0,
        0,
        0,
        3,
        4,
    ] and collect_values(sharded_df, "shard") == [0, 0, 1, 1, 2, 2]


def test_saved_models_classify_new_corpus(data, run, capsys):
    def make_document(doc_id):
        lang, alphabet = (("xa", "abcd"), ("xb", "wxyz"))[doc_id % 2]
        return (
            doc_id,
            generate_text(doc_id, 30, alphabet)
            + " zorblat quuxface" * (doc_id % 5 == 0),
            lang,
            "web",
        )

    data.write("old", list(map(make_document, range(300))), DOCUMENTS_SCHEMA)
    data.write("new", list(map(make_document, range(300, 310))), DOCUMENTS_SCHEMA)
    data.write(
        "labels",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)],
        "doc_id long, toxic int",
    )

    run("train-languages --docs ~/data/old.parquet --model ~/languages")
    predictions_df = run(
        "identify-languages --docs ~/data/new.parquet --model ~/languages --out ~/named"
    )
    assert set(collect_rows(predictions_df, "lang", "lang_pred")) == {
        ("xa", "xa"),
        ("xb", "xb"),
    }
    run(
        "train-toxicity --docs ~/data/old.parquet --labels ~/data/labels.parquet --model ~/toxicity"
    )
    non_toxic_df = run(
        "drop-toxic --docs ~/data/new.parquet --model ~/toxicity --out ~/civil"
    )
    assert collect_values(non_toxic_df, "doc_id") == [
        doc_id for doc_id in range(300, 310) if doc_id % 5
    ]

    with pytest.raises(SystemExit):
        run("drop-toxic --docs ~/data/new.parquet --model ~/languages --out ~/nothing")
    assert "holds a LanguageFilters" in capsys.readouterr().err


def test_saved_index_is_searchable_and_not_overwritten(data, run):
    schema = "vec_id long, embedding array<double>"
    data.write("vectors", [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 2.0])], schema)
    data.write("queries", [(9, [1.0, 0.5])], schema)
    run("build-index --vectors ~/data/vectors.parquet --index ~/index")
    with pytest.raises(SystemExit):
        run("build-index --vectors ~/data/queries.parquet --index ~/index")
    neighbours_df = run(
        "search-index --index ~/index --queries ~/data/queries.parquet --neighbours 2 --out ~/found"
    )
    assert collect_rows(neighbours_df) == [(9, 1, 3, 3.0), (9, 2, 1, 1.0)]


def test_url_filtering_and_chat_formatting(data, run):
    data.write(
        "pages", [("http://a.example/x",), ("http://b.example/x",)], "url string"
    )
    rules = [("allow", "example", "/"), ("block", "b.example", "/")]
    data.write("rules", rules, "verdict string, host string, path string")
    verdicts_df = run(
        "filter-urls --pages ~/data/pages.parquet --rules ~/data/rules.parquet --out ~/judged"
    )
    assert collect_rows(verdicts_df, "rule", "verdict") == [
        ("b.example/", "block"),
        ("example/", "allow"),
    ]

    data.write(
        "turns",
        [(1, 0, "assistant", "Hello")],
        "conv_id long, turn int, role string, text string",
    )
    assert (
        sum(
            run("format-chats --turns ~/data/turns.parquet --out ~/chats")
            .first()
            .loss_mask
        )
        == 1
    )
