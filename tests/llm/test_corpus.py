"""Corpus operators against brute force, exact round trips and held-out labels,
on small tables with nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwise.llm import queries
from cartwise.llm.common import stored_ids
from cartwise.llm.exact_dedup import mark_copies
from cartwise.llm.language import fit_languages, identify_languages
from cartwise.llm.mixing import mix
from cartwise.llm.near_duplicates import group_near_duplicates
from cartwise.llm.neighbours import nearest_neighbours
from cartwise.llm.packing import cut_documents, pack
from cartwise.llm.pages import page_number, read_archive, write_archive
from cartwise.llm.quality import fit_quality, score_quality
from cartwise.llm.sharding import shard_rows
from cartwise.llm.token_files import read_tokens, token_digests, write_tokens
from cartwise.llm.tokens import encoder, tokenizer_path

DOCS = "doc_id long, text string, source string, n_chars long"
# Made-up texts with odd cases.
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog", "a", 1), (2, "THE quick brown fox jumps over the lazy dog", "b", 1),
    (3, None, "a", None), (4, "", None, 0), (5, "  double  spaces\n\n\tand tabs ", "a", 3), (6, "word " * 30_000, "b", 4),
    (7, "été Straße <|endoftext|> it's we'll, «ok» 123 x", None, 5), (8, "one two three", "b", 6),
    (8, "one two three", "b", 6), (None, "no id here", "a", 7), (9, "one two three", "c", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/odd/documents.parquet")


def plain_ids(name, text, end):
    return encoder(tokenizer_path(name)).tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_token_files_round_trip(spark, docs, tmp_path):
    write_tokens(docs, str(tmp_path / "t"), tokenizer_path("byte_bpe_50k.json"), 2)
    found = read_tokens(spark, str(tmp_path / "t"))
    wanted = Counter((row[0], *plain_ids("byte_bpe_50k.json", row[1], 2)) for row in ROWS)
    rows = found.collect()
    assert Counter((row["doc_id"], *row["ids"]) for row in rows) == wanted
    rows.sort(key=lambda row: row["start"])
    assert [row["start"] for row in rows] == np.cumsum([0, *(row["n_tokens"] for row in rows)])[:-1].tolist()
    assert [row["doc_id"] or 0 for row in rows] == sorted(row["doc_id"] or 0 for row in rows)
    crc = {row["doc_id"]: row["ids_crc32"] for row in token_digests(found).collect()}
    assert crc[1] == zlib.crc32(np.array(plain_ids("byte_bpe_50k.json", ROWS[0][1], 2), "<u4").tobytes())
    plan = found.where("doc_id = 5")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,5)" in plan


def test_archive_round_trip(spark, tmp_path):
    long = "ä" * 600
    rows = [(1, "u", long), (2, "u", long), (3, None, long), (4, "u\r\nx", "short"), (5, "u", "short"), (6, "u", None)]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    archive = read_archive(spark, str(tmp_path / "w"))
    got = {row[0]: row[1:] for row in archive.select(
        page_number("record_id"), "record_type", page_number("refers_to"), "payload_bytes", "payload", "payload_digest").collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        revisit = page in (1, 2)
        assert got[page] == ("revisit" if revisit else "response", 3 if revisit else None, len(payload),
                             None if revisit else bytearray(payload), "sha1:" + hashlib.sha1(payload).hexdigest())
    assert archive.where("record_type = 'revisit'").count() == 2
    assert read_archive(spark, str(tmp_path / "w"), payload=False).where("payload is not null").isEmpty()


def test_quality_and_language_on_held_out_rows(spark, docs, odd):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    told = queries.document_languages(spark, folder).where("held_out").join(known, "doc_id").toPandas()
    assert (told["lang_pred"] == told["lang"])[told["lang"].notna()].mean() > 0.97

    blind = fit_quality(docs.selectExpr("doc_id", "text", "cast(null as int) quality"))
    assert {row[0] for row in score_quality(docs, blind, ["doc_id"]).select("quality_score").collect()} == {0.5}
    model = fit_languages(odd)
    found = identify_languages(docs, model)
    assert found.columns == [*docs.columns, "lang_pred", "lang_score"] and found.count() == len(ROWS)
    assert {(row["lang_pred"], row["lang_score"]) for row in found.where("doc_id in (3, 4)").collect()} == {("und", 0.0)}
    assert fit_languages(odd.limit(0)).predict("word") == ("und", 0.0)
    assert {model.predict(text) for text in ("½", "² ①", "12 _ !")} == {("und", 0.0)}


def test_rare_language_is_learned(spark):
    # Made-up words: one document in a thousand is in the second language.
    rows = [(n, " ".join(f"common{n * 7 % 999}x{i}" for i in range(20)), "a") for n in range(3000)]
    rows += [(5000 + n, f"zorü zaqö zuvä zorü {'zaqö' * n}", "b") for n in range(3)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=100, vocabulary=200)
    assert model.predict("zorü zuvä")[0] == "b" and model.predict("common7x3 common9x4")[0] == "a"


def test_ids_equal_the_plain_library():
    # Made-up texts of all kinds of pieces, special names and white space among them.
    chance = np.random.default_rng(1)
    pieces = ["foo", "Bar", " ", "  ", "\n", "\n\n", " \n", "\t", ".", ",", "é", "Straße", "it's", "'ll", "12", "½", "<|endoftext|>", "\r\n", "\xa0", "漢字", "!?", "_"]
    texts = ["".join(chance.choice(pieces, chance.integers(1, 14))) for _ in range(5000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(tokenizer_path(name))
        for text, wanted in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
            assert np.frombuffer(encoder(tokenizer_path(name)).encode(text), "<u4").tolist() == wanted.ids, text


def test_packing_keeps_every_token_once(docs, odd):
    path = tokenizer_path("word_bpe_49k.json")
    for table, length in ((docs, 16), (odd, 2048)):
        rows = pack(cut_documents(table, path, 0, length), length, group=500).toPandas()
        ends = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
        assert all((part["offset"].to_numpy() == np.cumsum([0, *part["length"]])[:-1]).all() for _, part in ends)
        assert ends["length"].sum().max() <= length
        assert rows["sequence_id"].nunique() <= 1.03 * rows["length"].sum() / length + 3
    assert rows["length"].sum() == sum(len(plain_ids("word_bpe_49k.json", row["text"], 0)) for row in odd.collect())
    assert pack(cut_documents(docs.limit(0), path, 0, 16), 16).isEmpty()


def test_shards_are_even_and_move_little(spark, docs):
    rows = spark.range(5003).withColumnRenamed("id", "doc_id")
    for table, total in ((rows, 5003), (docs.select("doc_id"), len(ROWS))):
        found = shard_rows(table, 8).toPandas()
        sizes = found.groupby("shard").size()
        assert sizes.sum() == total and sizes.max() - sizes.min() <= 1
        assert all(sorted(part) == list(range(len(part))) for _, part in found.groupby("shard")["slot"])
    loose = [shard_rows(rows, n, slack=1.25).toPandas().set_index("doc_id")["shard"].sort_index() for n in (8, 9)]
    assert loose[0].value_counts().max() <= 1.25 * 5003 / 8 + 1
    assert (loose[0] != loose[1]).mean() < 0.35
    assert shard_rows(rows.limit(0), 8).isEmpty()


def test_exact_copies(spark, docs):
    found = mark_copies(docs, ["doc_id", "n_chars"], keep="largest").collect()
    by_text = defaultdict(list)
    for row in found:
        by_text[row["text_sha256"]].append(row)
    assert len(found) == len(ROWS) and all(sum(row["kept"] for row in group) == 1 for group in by_text.values())
    digest = hashlib.sha256(b"one two three").hexdigest()
    assert {(row["keep_id"], row["group_size"]) for row in by_text[digest]} == {(9, 3)}
    # Many copies, far more than one partition holds.
    many = spark.range(20_000).selectExpr("id doc_id", "if(id % 3 = 0, 'X' || id, 'same text') text").repartition(7)
    kept = mark_copies(many, ["doc_id"]).where("kept and group_size > 1").collect()
    assert [(row["doc_id"], row["keep_id"], row["group_size"]) for row in kept] == [(1, 1, 13_333)]
    assert mark_copies(docs.limit(0), ["doc_id"]).isEmpty()


def test_mix_meets_targets(spark, docs):
    sizes = spark.range(4000).selectExpr(
        "id doc_id", "case when id % 3 = 0 then 'hot' when id % 50 = 1 then null else 's' || id % 4 end source",
        "if(id % 97 = 0, 5000, id % 60) size")
    first, again = (mix(sizes, [5, 2, 1]).toPandas() for _ in range(2))
    first["taken"] = first["size"] * first["copies"]
    sources = first.groupby("source", dropna=False).agg(
        size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    assert len(first) == 4000 and np.isclose(sources["target"].sum(), sources["size"].sum())
    assert (abs(sources["taken"] - sources["target"]) < 100).all() and first["copies"].max() <= 3
    assert first.set_index("doc_id")["copies"].equals(again.set_index("doc_id")["copies"].reindex(first["doc_id"]))
    alone = mix(spark.createDataFrame([(1, None, 0), (None, "a", 4)], "doc_id long, source string, size long"), [5, 2, 1])
    assert alone.count() == 2
    assert mix(sizes.limit(0), [5, 2, 1]).isEmpty()


def test_nearest_neighbours(spark):
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(600, 8)).round(3)
    vectors[100:130] = vectors[99]
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)],
                                  "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).toPandas()
    scores = vectors @ vectors.T
    right = 0
    for query, part in found.sort_values("rank").groupby("query_id"):
        order = sorted((n for n in range(600) if n != query), key=lambda n: (-round(scores[query, n], 9), n))[:20]
        right += len(set(order) & set(part["vec_id"]))
        assert np.allclose(part["score"], scores[query, part["vec_id"]]) and part["rank"].tolist() == list(range(1, 21))
    assert right >= 0.95 * 600
    assert nearest_neighbours(table.limit(0), table.limit(0), 20).isEmpty()


def similar_groups(rows):
    sets, reach = {}, {}
    for name, text in rows:
        words = (text or "").encode().lower().split()
        sets[name] = {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()
        reach[name] = name

    def top(name):
        while reach[name] != name:
            name = reach[name]
        return name

    names = sorted(sets)
    for n, a in enumerate(names):
        for b in names[:n]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                reach[high] = low
    return {name: (len(found), top(name)) for name, found in sets.items()}


def test_near_duplicates_equal_brute_force(spark, docs, odd):
    # Copies of one text with words changed, so that links form chains.
    chance, base = np.random.default_rng(5), [f"w{n}" for n in range(90)]
    chains = []
    for n in range(300):
        if n % 10 == 0:
            base = [f"w{n}.{i}" for i in range(90)]
        base = [f"x{n}" if i == chance.integers(90) else word for i, word in enumerate(base)]
        chains.append((5000 + n, " ".join(base)))
    rows = [(row["doc_id"], row["text"]) for row in odd.select("doc_id", "text").limit(400).collect()] + chains
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in group_near_duplicates(table).collect()}
    assert found == similar_groups(rows)
    small = group_near_duplicates(docs).collect()
    assert len(small) == len(ROWS) and {row["component_id"] for row in small if row["doc_id"] in (1, 2)} == {1}
    assert group_near_duplicates(docs.limit(0)).isEmpty()


def test_groups_of_documents_do_not_pass_through_the_driver(spark, docs):
    groups = group_near_duplicates(docs)
    groups.collect()
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()


def test_only_short_lists_of_ids_are_copied_to_executors(spark, monkeypatch):
    texts = spark.range(50).join(stored_ids(spark.range(5), "few"), "id", "left_semi")
    assert "BroadcastHashJoin" in texts._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr("cartwise.llm.common.FEW", 4)
    texts = spark.range(50).join(stored_ids(spark.range(5), "many"), "id", "left_semi")
    assert "Broadcast" not in texts._jdf.queryExecution().executedPlan().toString() and texts.count() == 5
