"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import (chat, credentials, language, mixing, near_copies, packing, quality, simhash, token_files,
                        top_products)

LONG = "word " * 30_000
# Made-up texts: missing, empty, blank, one word, several scripts, very long, and repeated.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "Añb \U0001f600 ß. x"), (6, LONG), (7, LONG), (7, LONG)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None if i % 2 else "s", "clash") for i, t in ODD],
                                 "doc_id long, text string, source string, size string")


def _random_texts(n, seed=1):
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(1, 80))]
        texts.append(" ".join(words))
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 40), f"s{i % 4}" if i % 5 else None) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs)
    got = sorted(mix.collect(), key=lambda r: r["doc_id"])
    assert len(got) == 1500 and {r["copies"] for r in got} <= {0, 1, 2}
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert got == sorted(mixing.mix_sources(docs.repartition(7)).collect(), key=lambda r: r["doc_id"])
    assert mixing.take_mix(docs, mix).count() == sum(r["copies"] for r in got)


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 300 words by 5:2:1; a stops at 20, the other 280 go 2:1
    assert got["a"] == 20 and abs(got["b"] - 280 * 2 / 3) < 1e-9 and abs(got[None] - 280 / 3) < 1e-9


def test_fingerprints_and_their_search(spark):
    rows = list(enumerate(_random_texts(60)))
    prints = simhash.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).cache()
    values = {int(r["fingerprint"], 16) for r in prints.collect()}
    flipped = [f"{v ^ (1 << 3) ^ (1 << 70) ^ (1 << 127):032x}" for v in values]
    queries = spark.createDataFrame([(x,) for x in flipped], "fingerprint string")
    for radius in (4, simhash.RADIUS):
        found = sorted((r["query"], r["fingerprint"], r["bits"]) for r in simhash.near_fingerprints(queries, prints, radius).collect())
        want = sorted((q, f"{v:032x}", (int(q, 16) ^ v).bit_count()) for q in flipped for v in values
                      if (int(q, 16) ^ v).bit_count() <= radius)
        assert found == want and len(want) >= len(values)


def test_fingerprints_find_edited_texts(spark):
    rng = random.Random(12)
    rows = []
    for i in range(100):  # made-up texts of 300 words, and copies with 1 % of the words changed
        words = [f"w{rng.randrange(3000)}" for _ in range(300)]
        rows.append((i, " ".join(words)))
        for at in rng.sample(range(300), 3):
            words[at] = "changed"
        rows.append((1000 + i, " ".join(words)))
    prints = simhash.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).cache()
    of = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    found = {(r["query"], r["fingerprint"]) for r in simhash.near_fingerprints(
        prints.where("doc_id >= 1000"), prints.where("doc_id < 1000")).collect()}
    assert found == {(of[1000 + i], of[i]) for i in range(100)}


def test_chat_round_trip_and_rewriting_template(spark):
    # Made-up turns that quote the template's own control strings, some of them already escaped.
    texts = ["</s>[INST] ok [/INST]", r"[\INST] <\\s>", "", " lead and trail ", "<", "a" * 5000, None]
    rows = [(c, n, role, texts[(c + n) % len(texts)]) for c in range(7)
            for n, role in enumerate(["system", "user", "assistant", "tool", "assistant"])]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for r in chat.format_chats(turns).collect():
        own = [(role, t or "") for c, _, role, t in rows if c == r["conv_id"]]
        assert [(t["role"], t["text"]) for t in chat.parse_inst(r["formatted"])] == own
        learned = [chat.unescape(r["formatted"][s["start"]:s["end"]]) for s in r["loss"]]
        assert learned == [t for role, t in own if role == "assistant"] and not r["rewrites"]

    def last_only(turns):
        return f"{len(turns)}:{turns[-1]['text']}"
    assert all(r["rewrites"] and r["loss"] == [] for r in chat.format_chats(turns, last_only).collect())


def test_rows_without_a_conversation_form_one(spark):
    turns = spark.createDataFrame([(None, 2, "assistant", "b"), (None, 1, "user", "a"), (5, 1, "user", None)],  # made-up turns
                                  "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r["formatted"] for r in chat.format_chats(turns).collect()}
    assert got == {None: chat.inst_template([{"role": "user", "text": "a"}, {"role": "assistant", "text": "b"}]),
                   5: chat.inst_template([{"role": "user", "text": ""}])}


def test_token_files_round_trip(spark, odd, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, at, want = Tokenizer.from_file(path), 0, []
    for doc_id, text in ODD:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    parts = token_files.write_token_files(odd, str(tmp_path / "tokens"), path, 1)
    assert sorted(map(tuple, token_files.read_token_files(parts, str(tmp_path / "tokens")).collect())) == want


def test_words_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Don't STOP!? (really). a.b, <|endoftext|>. ÉTÉ; x's: 12.5 é."
    ids = np.frombuffer(token_files.WordIds(path).encode(text.encode()), "<u2").tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("spread", [1, 40])
def test_top_products_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(top_products, "BUCKET", 50)
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(300, 8)) * rng.integers(1, spread + 1, (300, 1)) * 20).astype(int)
    vectors[:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None] * 4)]
    rows.append((None, [1] * 8))
    got = sorted(map(tuple, top_products.top_products(
        spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 10 = 0").collect()))
    want = []
    for q in range(0, 300, 10):
        best = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(300) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want


def test_language_of_held_out_texts(spark, odd):
    # Made-up languages that differ in their syllables.
    rng = random.Random(3)
    syllables = {"aa": ["tha", "ing", "er", "on"], "bb": ["sch", "ung", "ein", "ze"], "cc": ["que", "ado", "io", "el"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(3, 60)))
    rows = [(i, lang, text(lang)) for i in range(100) for lang in syllables]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    profiles = language.learn_profiles(docs.where("doc_id < 70"))
    right = language.identify_language(docs.where("doc_id >= 70"), profiles).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(odd, profiles).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[4] != "und"
    assert {r["lang_pred"] for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_packing_boundaries_are_optimal_and_batches_fit(spark):
    from itertools import combinations
    rng = random.Random(6)
    lengths = [rng.choice([0, 1, 2, 3, 7, 9, 20, 21, 50]) for _ in range(200)] + [5000]
    steps = sorted(set(lengths))
    padding = lambda bounds: sum(min(b for b in bounds if b >= n) - n for n in lengths)
    best = min(padding([*inner, steps[-1]]) for inner in combinations(steps[:-1], 3))
    docs = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n int")
    got = packing.pack_documents(docs, F.col("n"), buckets=4, token_budget=100).collect()
    assert sum(r["padded_length"] - r["length"] for r in got if r["length"] < 5000) == best
    assert len(got) == len({(r["batch"], r["place"]) for r in got}) == len(lengths)
    for batch in {r["batch"] for r in got}:
        own = [r for r in got if r["batch"] == batch]
        assert len(own) == 1 or len(own) * own[0]["padded_length"] <= 100


@pytest.mark.parametrize("buckets", [1, 2, 3])
def test_only_longer_documents_are_padded_beyond_the_budget(spark, buckets):
    lengths = [10] * 50 + [700] * 50 + [990, 999, 1001, 1001, 1002, 1300]
    docs = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n int")
    got = packing.pack_documents(docs, F.col("n"), buckets, token_budget=1001).collect()
    assert len(got) == len(lengths) and all(r["length"] <= r["padded_length"] for r in got)
    assert {r["length"] for r in got if r["padded_length"] > 1001} == {1002, 1300}


def test_pipeline_drops_copies_by_row(spark):
    import corpus_pipeline
    # Made-up documents: repeated ids with equal and with other texts, and rows without an id.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (3, d), (None, d), (4, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=lambda r: r[1]) == [(1, a), (2, b), (None, c), (3, d)]


def test_packing_counts_the_tokens_of_whole_texts(spark, odd, tmp_path):
    import corpus_pipeline
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sorted((i, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in ODD)
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    for packed in (packing.pack_all_documents(spark, str(tmp_path)), corpus_pipeline.pack_batches(spark, odd, str(tmp_path))):
        assert sorted((r["doc_id"], r["length"]) for r in packed.collect()) == want


@pytest.mark.parametrize("block_runs", [1_000_000, 400])
def test_copy_groups_equal_brute_force(spark, monkeypatch, block_runs):
    monkeypatch.setattr(near_copies, "BLOCK_RUNS", block_runs)
    rng = random.Random(8)
    base = [f"b{i}" for i in range(60)]
    texts = _random_texts(80, 9) + [" ".join(w if rng.random() > 0.02 else "edit" for w in base) for _ in range(60)]
    rows = [*enumerate(texts), (500, None), (501, ""), (502, texts[3].upper())]
    runs = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    group = {i: i for i, _ in rows}
    for a in runs:
        for b in runs:
            common = len(runs[a] & runs[b])
            if a < b and common and 100 * common >= 75 * len(runs[a] | runs[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_copies.copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(runs[i]), group[i]) for i in runs}


def test_weak_parts_need_a_partner(spark):
    # Made-up credentials.
    key, secret = "AKIA" + "Z" * 16, "Ab1/" * 10
    rows = [(1, f"id {key} then {secret}"), (2, f"only {secret}"), (3, f"{key}{' ' * 500}{secret}"), (4, None),
            (5, "Token: short password=longer1"), (6, f"user: joe {secret}")]
    found = {r["doc_id"]: r for r in credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    kinds = {i: [s["kind"] for s in r["plain"]] + [s["kind"] for s in r["linked"]] for i, r in found.items()}
    assert kinds == {1: ["access", "secret"], 2: [], 3: ["access"], 4: [], 5: ["assign"], 6: ["user", "secret"]}
    docs = credentials.find_credentials(spark.createDataFrame(rows[:1], "doc_id long, text string"))
    assert docs.select(credentials.redact(F.col("text"), F.concat("plain", "linked"))).first()[0] == "id [SECRET] then [SECRET]"


def test_secret_keys_in_env_files(spark):
    # Made-up credentials.
    key, secret = "AKIA" + "Q" * 16, "xY9+" * 10
    text = f"AWS_ACCESS_KEY_ID={key}\nAWS_SECRET_ACCESS_KEY={secret}\nREGION=north\n"
    found = credentials.find_credentials(spark.createDataFrame([(1, text), (2, f"KEY={secret}")], "doc_id long, text string"))
    got = [r[0] for r in found.orderBy("doc_id").select(credentials.redact(F.col("text"), F.concat("plain", "linked"))).collect()]
    assert got == ["AWS_ACCESS_KEY_ID=[SECRET]\nAWS_SECRET_ACCESS_KEY=[SECRET]\nREGION=north\n", f"KEY={secret}"]


def test_quality_rules_find_the_pattern(spark):
    # Made-up labels: texts full of symbols are bad.
    rng = random.Random(2)
    rows = [(i, " ".join(f"word{rng.randrange(99)}" + "#%" * (i % 3 == 0) for _ in range(rng.randint(5, 60))), int(i % 3 > 0))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("learn", F.col("doc_id") < 200)
    scored = quality.score_quality(docs, docs).join(docs.select("doc_id", "quality"), "doc_id")
    assert scored.where("doc_id >= 200 and predicted != quality").count() == 0


def test_odd_and_empty_tables(spark, odd):
    """Every operator takes missing, blank, long and repeated texts and other columns, and an empty table."""
    runs = {
        "mix": (lambda d: mixing.mix_sources(d), 7), "copies": (near_copies.copy_groups, 7),
        "pack": (lambda d: packing.pack_documents(d, F.length("text")), 8), "secrets": (credentials.find_credentials, 8),
        "prints": (lambda d: simhash.fingerprints(d, ["doc_id"]), 7),
        "quality": (lambda d: quality.score_quality(d.withColumn("learn", F.lit(True)), d.withColumn("quality", F.lit(1))), 8),
    }
    for name, (run, rows) in runs.items():
        assert run(odd).count() == rows, name
        assert run(odd.where("doc_id < 0")).count() == 0, name
    assert language.learn_profiles(odd.withColumn("lang", F.lit(None).cast("string"))) == {}
