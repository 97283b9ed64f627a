"""Chat formatting as an exact round trip, components against a plain search, and the stages together."""

from __future__ import annotations

import random
import tempfile

from splitlens.llm import chat
from splitlens.llm.components import connected_components


def test_formatting_reads_back_exactly(spark):
    """The turns are made up; some try to close their turn or to open another one."""
    pick = random.Random(8)
    parts = ["<|user|>\n", "</s>\n", "[INST] ok [/INST]", "<\\|", "\\", "<", "|", ">", "<|>", "é中😀", "\n", "word ", "</s>", "[\\\\/INST]"]
    rows = []
    for conversation in range(60):
        for turn in range(pick.randint(1, 5)):
            text = pick.choice([None, "", "".join(pick.choices(parts, k=pick.randint(1, 12)))])
            rows.append((conversation, turn, pick.choice(["user", "assistant", "assistant", None, "<|x|>"]), text, "extra"))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id string").repartition(5)
    formatted = chat.format_conversations(table)
    for row in formatted.collect():
        turns = [(role or "", text or "") for conversation, _, role, text, _ in rows if conversation == row.conv_id]
        assert chat.parse(row.formatted) == turns
        raw = row.formatted.encode()
        loss = [chat.unescape(raw[a:b].decode()) for a, b in zip(row.loss_start, row.loss_end, strict=True)]
        assert loss == [text for role, text in turns if role == "assistant"]
    assert chat.readback(formatted).count() == 60
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = [*chain, (7, 3), (7, 9), (9, 9), (3, 7), (50, 51)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(100, 141), 100), 3: 3, 7: 3, 9: 3, 50: 50, 51: 50}


def test_components_of_a_node_between_two_others(spark):
    found = connected_components(spark.createDataFrame([(1, 3), (2, 3)], "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == [(1, 1), (2, 1), (3, 1)]


def test_stages_keep_clean_documents_and_the_columns(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
    assert 0.6 * count < docs.count() < count
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_one_document_of_a_pair_that_is_four_fifths_alike_stays(spark):
    """Made-up texts: 100 shingles each, 90 of them shared, so a similarity of 90/110."""
    import corpus_pipeline

    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join([*words[:94], *(f"x{i}" for i in range(10))])]
    docs = spark.createDataFrame([(5, texts[0]), (3, texts[1])], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()] == [3]


def test_repeated_rows_and_missing_ids_pass_the_stages(spark, scratch):
    """Made-up texts: a row that stands twice, an id on two texts, texts without an id, and leaks of one item."""
    import corpus_pipeline

    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    leak = text("item", 20)
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (2, text("c")), (None, text("d")), (None, text("e")), (None, text("e"))]
    rows += [(None, text("b")), (2, f"{text('f')} {leak}"), (None, f"{text('g')} {leak}")]
    folder = tempfile.mkdtemp(prefix="benchmark-", dir=scratch.removeprefix("file:"))
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
    left = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert left == [(0, text("d")), (0, text("e")), (1, text("a")), (2, text("b")), (2, text("c"))]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == 5


def test_passages_are_cut_and_everything_else_stays(spark):
    """Made-up texts; some columns have names that the operators use for their own results."""
    import corpus_pipeline

    shared = " ".join(f"w{i}" for i in range(40))
    texts = [f"first\n\n{shared} a", f"{shared}\tsecond", "on  two\nlines", None, ""]
    docs = spark.createDataFrame(
        [(i, t, "en", -1, f"x{i}", None) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, n_chars int, n_words string, n_removed double",
    )
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    assert sorted(tuple(r) for r in cut.collect()) == [
        (0, "first a", "en", 7, "x0", None),
        (1, "second", "en", 6, "x1", None),
        (2, "on  two\nlines", "en", -1, "x2", None),
        (3, None, "en", -1, "x3", None),
        (4, "", "en", -1, "x4", None),
    ]
