"""The whole pipeline over a few made-up documents."""

import random

import pytest

import corpus_pipeline
from trailhead.session import stored

WORDS = ("river stone forest morning walker bridge valley quiet village garden winter summer letter window music teacher "
         "harbour market island story evening kitchen mountain silver paper engine doctor travel copper orange").split()
COLUMNS = "doc_id long, text string, lang string, n_chars long, n_dropped string, _score string, row string, text_hash string"


def prose(seed):
    choose = random.Random(seed)
    return "\n".join(f"The {' '.join(choose.choices(WORDS, k=14))} number {choose.randrange(10**6)}." for _ in range(12))


def spam(seed):
    choose = random.Random(seed)
    return "\n".join(" ".join(choose.choices(["$$$", "CLICK!!", "WIN>>", "xXx", "#1#", "FREE%%", "==>"], k=30)) +
                     f" {choose.randrange(10**6)}" for _ in range(12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    texts = [(i, prose(i)) for i in range(200)] + [(i, spam(i)) for i in range(200, 300)]
    odd = [(400, prose(3).replace("number", "count", 1)),        # a near copy of document 3
           (401, prose(401) + "\n" + prose(5).split("\n")[0]),   # ends in a line of document 5
           (402, prose(402)), (402, prose(402)),                 # a repeated row
           (None, prose(403))]
    spark.createDataFrame([(i, t, "en", len(t), "own", "own", "own", "own") for i, t in texts + odd], COLUMNS).write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i, _ in texts], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
        assert docs.columns == columns
        seen[name] = docs.collect()
        assert {(r.lang, r.n_dropped, r._score, r.row, r.text_hash) for r in seen[name]} == {("en", *["own"] * 4)}
    clean = set(range(200)) | {401, 402, None}
    assert {r.doc_id for r in seen["quality classifier"]} == clean | {400}
    lines = {r.doc_id: r for r in seen["line dedup"]}
    assert lines[401].text == prose(401) and lines[401].n_chars == len(prose(401))
    assert lines[7].text == prose(7)
    last = [r.doc_id for r in seen["n-gram join"]]
    assert set(last) - {400} == clean and last.count(402) == 1


def test_packed_pieces_cover_every_document_once(spark, folder):
    pieces = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    assert set(range(200)) | {401, 402, None} <= set(pieces) and not set(pieces) & set(range(200, 300))
    for found in pieces.values():
        assert sum(n for _, n, _ in found) == found[0][2]
        assert sorted(at for at, _, _ in found) == [sum(n for s, n, _ in found if s < at) for at, _, _ in sorted(found)]


def test_no_documents_give_no_pieces(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
