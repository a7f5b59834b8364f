"""Each operator against a brute-force version, a round trip or held-out rows, over small tables
built here. All texts are made up for these tests."""

import hashlib
import math
import os
import pickle
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quire.llm import attention_lm, fingerprints, language, packing, repeats, sharding, shingle_join, url_rules, vector_links
from quire.llm.components import link_components
from quire.llm.storage import saved
from quire.llm.text_hash import shingles
from quire.llm.word_pieces import word_ids

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
VOWELS = {"en": ["th", "on", "er", "in"], "de": ["sch", "ung", "ei", "ü"]}


def text(seed, words=60, lang="en"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(VOWELS[lang], k=rng.randint(1, 4))) + rng.choice(["", "", ","]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = text(1, 80)
    found = [None, "", "  \t\n", "!!! ...", "one", "one", "x" * 5000, text(2, 4000), base, base, base + " added words", text(3) + " " + base[:250]]
    found += [text(i, lang="de" if i % 2 else "en") for i in range(10, 40)]
    return [(i, t, None if i % 7 == 0 else "en", "s", None) for i, t in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def smallest(ids, links):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (5, 4), (4, 9), (9, 3), (7, 7), (20, 21)], "a long, b long")
    assert {r["node"]: r["component"] for r in link_components(links).collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 9: 1, 20: 20, 21: 20}


def test_long_regular_words_do_not_collide(spark):
    word = "a"
    while len(word) < 2048:  # the same letters in an order that fools sums of powers
        word += word.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word)], "doc_id long, text string")
    found = shingle_join.similar_documents(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 2, 3: 1}


def test_shingle_frequencies_stay_packed_until_a_task_reads_them(docs, rows):
    sent = pickle.dumps(shingle_join._frequency_levels(docs, 5))
    assert len(sent) < shingle_join.SLOTS / 100
    levels, repeated = pickle.loads(sent)
    assert (len(levels), len(repeated) * 8) == (shingle_join.SLOTS, shingle_join.REPEATED_BITS)
    found, times = np.unique(np.concatenate([shingles(r[1], 5) for r in rows]), return_counts=True)
    often = found[times > 1]
    assert len(often) and levels[often >> np.uint64(40)].all()
    assert np.unpackbits(repeated)[often >> np.uint64(37)].all()


def test_similar_documents(docs, rows):
    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), c) for i, c in smallest(sets, links).items()}


@pytest.mark.parametrize("together", [1, 4000])
def test_repeats(docs, rows, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    seen, want = set(), {}
    for i, t, *_ in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        want[i] = np.frombuffer(data, "u1")[~gone].tobytes()
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()} == want


def test_repeated_rows_and_missing_ids_keep_one_text(spark):
    long, other, short = text(50), text(51), "short"
    found = [(1, long), (1, long), (2, short), (2, short), (None, other), (None, other), (None, long)]
    kept = repeats.remove_repeats(spark.createDataFrame(found, "doc_id long, text string"), as_text=True).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in kept) == sorted([(0, ""), (0, ""), (0, other), (1, ""), (1, long), (2, short), (2, short)])


def test_vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((40, 8))
    found = [b + rng.standard_normal(8) * 0.05 * k for k in range(4) for b in base[: 40 - 8 * k]] + [base[0], base[0]]
    rows = [(i, v.tolist(), i % 2 if i < 100 else 0) for i, v in enumerate(found)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0], []]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, base[0].tolist(), None)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 1000}
    links = [(a, b) for a, b in combinations(unit, 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    want = smallest([r[0] for r in rows], links)
    got = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), part_rows=20).collect()
    assert {r["vec_id"]: r["component_id"] for r in got} == want
    assert sum(r["n_links"] for r in got) == 2 * len(links)


def test_vectors_that_share_an_id_count_alone(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (3, [0.01, 1.0], 0)]
    got = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)]


def test_shards_hold_nearly_equal_bytes(spark):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, "x" * int(rng.paretovariate(1.2) * 20 % 3000)) for i in range(3000)], "doc_id long, text string")
    totals = {}
    for r in sharding.shard_by_bytes(docs, shards=4).collect():
        totals[r["shard"]] = totals.get(r["shard"], 0) + r["size"]
    assert len(totals) == 4 and max(totals.values()) < 1.05 * sum(totals.values()) / 4


def test_shards_and_packing(docs, rows):
    shards = sharding.shard_by_bytes(docs, shards=4).collect()
    assert len(shards) == len(rows)
    for s in range(4):
        assert sorted(r["slot"] for r in shards if r["shard"] == s) == list(range(sum(r["shard"] == s for r in shards)))
    ids = {i: packing.word_ids(packing.default_tokenizer()).of_text(t or "") + bytes(4) for i, t, *_ in rows}
    packed = packing.pack_documents(docs, capacity=512).collect()
    used = {}
    for r in packed:
        assert zlib.crc32(ids[r["doc_id"]][4 * r["start"] : 4 * (r["start"] + r["length"])]) == r["ids_crc32"]
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in packed) == sum(map(len, ids.values())) // 4
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 512


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = rng.integers(1, 65, rng.integers(1, 40))
        assert -(-lengths.sum() // 64) <= packing.fewest_sequences(lengths, 64) <= len(packing.best_fit_decreasing(lengths, 64)[2])


def test_urls(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow")], "host string, path string, verdict string")
    urls = ["http://A.org/x/1", "https://b.a.org/x/y?q", "http://ba.org/x/", "ftp://a.org", None, "a.org/x/", "http://c.com/#f", "http://a.org/x/1"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.org", "/x/1", "a.org/x/", "block"), 1: ("b.a.org", "/x/y", "a.org/x/y", "allow"), 2: ("ba.org", "/x/", "org/", "allow"),
        3: ("a.org", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("c.com", "/", None, "allow"), 7: ("a.org", "/x/1", "a.org/x/", "block"),
    }


def test_urls_equal_a_lookup_of_every_rule(spark):
    rng = random.Random(4)
    host = lambda: ".".join(rng.choices(["a", "b", "com", "org"], k=rng.randint(1, 3)))
    path = lambda: "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))
    rules = {(host(), path()): rng.choice(["allow", "block"]) for _ in range(25)}
    urls = [(i, host(), path()) for i in range(400)]
    want = {}
    for i, h, p in urls:
        fits = [(len(rh + rp), len(rh), rh + rp, v) for (rh, rp), v in rules.items() if ("." + h).endswith("." + rh) and p.startswith(rp)]
        want[i] = max(fits)[2:] if fits else (None, "allow")
    pages = spark.createDataFrame([(i, f"https://{h}{p}") for i, h, p in urls], "page_id int, url string")
    table = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, table, together=7).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == want
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
    assert {r["verdict"] for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_languages_held_out(spark):
    def table(ids):
        return spark.createDataFrame([(i, text(i, 30, "de" if i % 2 else "en"), "de" if i % 2 else "en") for i in ids], "doc_id long, text string, lang string")

    model = language.fit_languages(table(range(100)))
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in language.identify_languages(table(range(200, 260)), model).collect())
    odd = spark.createDataFrame([(1, None, 5), (2, "123 !", 6)], "doc_id long, text string, score int")
    assert {r["lang_pred"] for r in language.identify_languages(odd, model).collect()} == {"und"}
    assert language.fit_languages(table([]).limit(0)) is None


def test_fingerprints(docs, rows):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(rows) and got[8]["fingerprint"] == got[9]["fingerprint"]
    assert got[9]["near_next"] == 1 and all(0 <= r["near_edited"] <= 1 for r in got.values())


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_linked_fingerprints(spark, rows, percent):
    base = text(70, 100)
    found = [(r[0], r[1]) for r in rows] + [(100 + i, " ".join(base.split()[i:])) for i in range(0, 60, 4)] + [(500, base), (500, base)]
    docs = spark.createDataFrame(found, "doc_id long, text string")
    sets = [(r[0], set(r[1])) for r in docs.select("doc_id", fingerprints.signatures(docs["text"])).collect()]
    links = [(i, j) for i, j in combinations(range(len(sets)), 2) if (a := sets[i][1]) and (b := sets[j][1]) and 100 * len(a & b) >= percent * len(a | b)]
    family = smallest(range(len(sets)), links)  # ids rise with the rows
    want = sorted((sets[i][0], sum(i in x for x in links), sets[family[i]][0]) for i in range(len(sets)))
    assert sorted(map(tuple, fingerprints.linked_fingerprints(docs, percent).collect())) == want
    assert sorted(map(tuple, fingerprints.fingerprint_groups(docs, percent).collect())) == sorted((i, group) for i, _, group in want)


def test_ids_equal_those_of_the_tokenizer(rows):
    path = packing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    special = [t.content for t in plain.get_added_tokens_decoder().values()]
    texts = [r[1] or "" for r in rows] + [f"Ends here. {token} New text, {token}{token}" for token in special]
    for text in texts:
        assert np.frombuffer(word_ids(path).of_text(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_text_scores(docs, rows):
    got = {r["doc_id"]: r for r in attention_lm.score_texts(docs, docs.where("doc_id > 5"), steps=30).collect()}
    assert len(got) == len(rows) and got[0]["n_tokens"] == 1
    assert all(np.isfinite(r["score"]) and r["score"] < 0 and r["base_score"] < 0 for r in got.values())


def test_word_model_looks_up_as_many_words_as_its_table_holds(docs, rows, spark, monkeypatch):
    counts = [("a", 900), ("b", 400), ("c", 400), ("d", 9), ("e", 2), ("f", 2)]
    words = spark.createDataFrame(counts, "word string, times long")
    assert attention_lm._common_words(words) == dict(counts)
    monkeypatch.setattr(attention_lm, "COMMON_WORDS", 5)
    assert attention_lm._common_words(words) == dict(counts[:4])
    found = {i: [*attention_lm._words(t), attention_lm.END] for i, t, *_ in rows}
    times = Counter(w for i in found if i > 5 for w in found[i])
    scale = math.log10(sum(times.values()) + 0.1 * (len(times) + 1))
    for r in attention_lm.score_texts(docs, docs.where("doc_id > 5"), steps=2).collect():
        assert r["n_known"] == sum(w in times for w in found[r["doc_id"]])
        assert math.isclose(r["base_score"], sum(math.log10(times[w] + 0.1) - scale for w in found[r["doc_id"]]), rel_tol=1e-9)


def test_attention_counts_and_trains_on_all_texts(spark, monkeypatch):
    monkeypatch.setattr(attention_lm, "PART", 500)  # several parts, whose weights are averaged
    found = [(i, "alpha beta " * 5 + ("gamma delta" if i % 2 else "gamma omega")) for i in range(1500)]
    training = spark.createDataFrame(found, "doc_id long, text string")
    path = packing.default_tokenizer()
    encoded = attention_lm._encoded(training, path, packing.word_ids(path).tokenizer.get_vocab_size())
    ids = {w: np.frombuffer(packing.word_ids(path).of_text(w), "<u4") for w in ("gamma", "delta", "omega")}
    class_of = np.zeros(packing.word_ids(path).tokenizer.get_vocab_size() + 1, int)
    class_of[ids["gamma"][-1]] = 1
    after = attention_lm._following(encoded, class_of)[1]
    assert after[ids["delta"][0]] == after[ids["omega"][0]] == 750 and after.sum() == 1500
    dealt = attention_lm._parts(encoded, 32).collect()
    assert {r["part"] for r in dealt} == set(range(32))
    assert sorted(r["ids"] for r in dealt) == sorted(r["ids"] for r in encoded.collect())
    model = attention_lm.fit_attention(training, path, steps=20)
    assert all(np.isfinite(w).all() for w in model.weights.values())


def test_pipeline(spark, docs, rows, scratch):
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {8, 11, 20} <= kept and not kept & {0, 1, 2, 3, 5, 9}


def test_pipeline_keeps_one_of_repeated_rows(spark):
    same, different, nameless = text(60), [text(61), text(62)], text(63)
    found = [(1, same), (1, same), (2, different[0]), (2, different[1]), (None, nameless), (None, same)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in found], DOCS)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = saved(stage(spark, docs, ""), name.replace(" ", "-"))
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect())
    assert kept == sorted([(0, nameless), (1, same), (2, different[0]), (2, different[1])])
