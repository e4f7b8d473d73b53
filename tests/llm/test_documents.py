"""Operators on documents against plain versions of what they compute."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerframe.llm import decontamination, language, mixing, quality, repeats, sharding, simhash
from tests.llm.rows import documents, prose, texts


def plain_words(text):
    return (text or "").encode().lower().split()


def test_fingerprints_and_groups_match_all_pairs(spark):
    found = simhash.near_duplicates(documents(spark)).collect()
    codes = {}
    for key, text, _ in texts():
        words = plain_words(text)
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + n]), 42) for k in range(len(words) - n + 1)] if words else []
        codes[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    group = {k: k for k in codes}
    for _ in codes:
        group = {a: min(group[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 2) for a in codes}
    assert sorted((r["id"], r["code"] % (1 << 64), r["component"]) for r in found) == sorted((k, codes[k], group[k]) for k, *_ in texts())


def test_one_document_of_each_near_duplicate_group_stays(spark):
    kept = [r["doc_id"] for r in simhash.drop_near_duplicates(documents(spark)).collect()]
    assert 3 in kept and not {40, 41, 45} & set(kept)
    assert kept.count(66) == 2, "rows that share an id stay together"


def test_pairs_within_distance_match_all_pairs():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 1 << 62, 30, dtype=np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 63, (30, 8), dtype=np.uint64)))
    apart = np.bitwise_count(codes[:, None] ^ codes)
    for distance in (0, 1, 2, 3):
        got = {tuple(sorted(p)) for a, b in simhash.close_pairs(codes, 0, distance) for p in zip(a.tolist(), b.tolist(), strict=True)}
        assert got == {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes)) if apart[i, j] <= distance}


def test_chain_of_links_is_one_component(spark):
    from ledgerframe.llm.components import component_roots

    links = spark.createDataFrame([(k, k + 1) for k in range(-3, 40)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    roots = {r["node"]: r["root"] for r in component_roots(links).collect()}
    assert roots == {k: -3 for k in range(-2, 41)} | {101: 100}


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2, 0])
def test_bytes_seen_in_earlier_texts_are_cut(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    found = repeats.remove_repeats(documents(spark), length=50)
    got = sorted((r["id"], r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in found.collect())
    first, want = {}, []
    for key, text, _ in sorted(texts(), key=lambda r: r[0]):
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], key)
    for key, text, _ in texts():
        data = (text or "").encode()
        gone = {b for k in range(len(data) - 49) if first[data[k : k + 50]] < key for b in range(k, k + 50)}
        edges = [k for k in range(len(data) + 1) if (k in gone) != (k - 1 in gone)]
        want.append((key, len(data), list(zip(edges[::2], edges[1::2], strict=True)), bytes(b for k, b in enumerate(data) if k not in gone)))
    assert got == sorted(want)


def test_a_common_phrase_does_not_gather_its_surroundings():
    # One made-up phrase of 40 bytes, each time between other words.
    rows = [f"{prose(2 * k, 12)} {'the same forty bytes in every single text'[:40]} {prose(2 * k + 1, 12)}" for k in range(2000)]
    table, key = pa.table({"id": range(len(rows)), "text": [r.encode() for r in rows]}), (pa.scalar(0),)
    shared = repeats._shared_anchors(100)(repeats._offer_anchors(1, 50)(key, table))
    found = repeats._offer_snippets(500, 50)(key, table, shared)
    assert max(len(t) for t in found.column("texts").to_pylist()) < 100 * 80
    assert max(len(k) // 8 for k in found.column("keys").to_pylist()) < len(rows) / 4


def test_maximal_repeats_match_all_substrings():
    import random

    pick = random.Random(3)
    for _ in range(300):
        strings = [bytes(pick.choice(b"ab") for _ in range(pick.randint(0, 12))) for _ in range(pick.randint(1, 6))]
        least, places, want = pick.randint(1, 4), defaultdict(list), {}
        for i, s in enumerate(strings):
            for a in range(len(s)):
                for b in range(a + least, len(s) + 1):
                    places[s[a:b]].append((i, a))
        for text, at in places.items():
            after = {strings[i][a + len(text) : a + len(text) + 1] or (i, a) for i, a in at}
            before = {strings[i][a - 1 : a] or (i, a) for i, a in at}
            if len(at) > 1 and len(after) > 1 and len(before) > 1:
                want[text] = sorted(at)
        sizes, repeat, string, offset = repeats.maximal_repeats(strings, np.cumsum([len(s) for s in strings]), least)
        got = defaultdict(list)
        for r, s, o in zip(repeat.tolist(), string.tolist(), offset.tolist(), strict=True):
            got[r, strings[s][o : o + sizes[r]]].append((s, o))
        assert {text: sorted(at) for (_, text), at in got.items()} == want


def test_language_scores_beat_word_counts_on_held_out_texts(spark):
    # Two made-up languages that share no words, so that neighbours tell which one it is.
    rows = [(k, prose(k, 60) if k % 2 else " ".join(w[::-1].replace("o", "y") + "ing" for w in prose(k, 60).split()), "s") for k in range(160)]
    rows += [r for r in texts() if r[0] in (60, 61, 62, 65, 66)]
    rows = [(1000 + n, *r[1:]) for n, r in enumerate(rows)]
    found = {r["id"]: r for r in language.score_texts(documents(spark, rows), F.col("doc_id") % 5 == 1).collect()}
    seen = Counter(w for k, t, _ in rows if k % 5 != 1 for w in [*plain_words(t), None])
    total, score, base = sum(seen.values()), 0, 0
    for key, text, _ in rows:
        tokens, r = [*plain_words(text), None], found[key]
        want = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in tokens)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (key % 5 == 1, len(tokens), sum(w in seen for w in tokens), total)
        assert r["base_score"] == pytest.approx(want)
        if r["held_out"]:
            score, base = score + r["score"], base + want
    assert score > base


def test_chances_of_all_next_words_sum_to_one():
    rng = np.random.default_rng(2)
    tokens, words = np.full((language.CLASSES + 1, language.GROUPS), 30.0), np.full((language.CLASSES + 1, language.GROUPS), 2.0)
    tokens[language.CLASSES], words[language.CLASSES] = [20, *[0] * (language.GROUPS - 1)], [1, *[0] * (language.GROUPS - 1)]
    weights = tuple(rng.normal(size=shape).astype(np.float32) for shape in ((language.ENDINGS, language.CLASSES + 1), (4096, language.GROUPS)))
    model = language.Model(np.r_[np.arange(language.SLOTS) % language.CLASSES, language.CLASSES], tokens, words, weights)
    # After any two words: the two known words of each group, of 15 tokens each, and its unknown one.
    codes = [(slot << language.NAME_BITS | group, n) for slot in range(language.CLASSES) for group in range(language.GROUPS) for n in (15, 15, 0)]
    codes += [(language.END << language.NAME_BITS, n) for n in (20, 0)]
    texts_of = np.array([[5 << language.NAME_BITS | 77, 9 << language.NAME_BITS | 3, code] for code, _ in codes], np.uint32)
    each = [10 ** model.score(text, np.array([15, 15, n]))[2] for text, (_, n) in zip(texts_of, codes, strict=True)]
    assert sum(each) == pytest.approx(1, abs=1e-4)


def test_context_ranks_words_of_one_class(spark):
    # Made-up texts: two equally common words with the same ending, each after a word of its own.
    rows = [(5 * k, " ".join(pair for n in range(40) for pair in (("ka vonter", "lo miter")[(n + k) % 2], prose(50 * k + n, 2))), "s") for k in range(60)]
    rows += [(5 * k + 1, text, "s") for k, text in enumerate(["ka vonter", "ka miter", "lo vonter", "lo miter"], 100)]
    found = [r["score"] for r in language.score_texts(documents(spark, rows), F.col("doc_id") % 5 == 1).where("held_out").orderBy("id").collect()]
    assert found[0] > found[1] and found[2] < found[3]


def test_shards_are_equal_and_whole(spark):
    docs = documents(spark)
    found = sharding.shuffle_to_shards(docs, 7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} == {len(texts()) // 7, len(texts()) // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter((r[0], r[1]) for r in texts())
    assert sharding.shuffle_to_shards(docs, 7, rows_per_run=2).select("shard", "slot").distinct().count() == len(texts())


def test_rows_of_neighbouring_partitions_are_shuffled_apart(spark):
    rows = spark.range(0, 8000, 1, 4).withColumnRenamed("id", "key")
    place = {r["key"]: (r["shard"], r["slot"]) for r in sharding.shuffle_to_shards(rows, 8).collect()}
    for ahead in (2000, 4000):
        pairs = [(place[k], place[k + ahead]) for k in range(8000 - ahead)]
        for a in (0, 1):
            for b in (0, 1):
                assert abs(np.corrcoef([p[a] for p, _ in pairs], [q[b] for _, q in pairs])[0, 1]) < 0.07


def test_communication_matrix_follows_the_uniform_shuffle():
    counts = Counter(int(sharding.communication_matrix([3, 2], 2, seed)[0, 0]) for seed in range(4000))
    # Shard 0 takes 3 of 5 rows: C(3, k) C(2, 3 - k) / C(5, 3) of them from the first partition.
    assert [counts[k] / 4000 for k in (1, 2, 3)] == pytest.approx([0.3, 0.6, 0.1], abs=0.03)
    big = sharding.communication_matrix([20_000_000_000, 10_000_000_001, 0], 3, 1)
    assert big.sum(1).tolist() == [20_000_000_000, 10_000_000_001, 0] and np.ptp(big.sum(0)) == 1


def test_mix_meets_targets(spark):
    docs = documents(spark, [(k, prose(k, 3 + k % 40), f"s{k % 4}" if k % 9 else None) for k in range(900)] + [(901, None, "s1"), (902, "", "only empty")])
    sized = docs.withColumn("size", mixing.word_count("text"))
    found = mixing.mix(sized).collect()
    taken, size, target = Counter(), Counter(), {}
    for r in found:
        taken[r["source"]] += r["copies"] * r["size"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3 and (r["copies"] == 0 or r["size"])
    assert len(found) == 902 and sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 21 for s in size), "half the longest document"
    again = {(r["doc_id"], r["copies"]) for r in mixing.mix(sized.repartition(5)).collect()}
    assert again == {(r["doc_id"], r["copies"]) for r in found}


def test_mix_leaves_other_columns_alone(spark):
    names = ["row", "_row", "rate", "_rate", "extra", "of", "doc", "chance", "spot"]
    docs = spark.createDataFrame([(k, 5, f"s{k % 2}", *names) for k in range(20)], ["doc_id", "size", "source", *names])
    found = mixing.mix(docs)
    assert found.columns == [*docs.columns, "source_size", "target", "copies"]
    assert {tuple(r[n] for n in names) for r in found.collect()} == {tuple(names)}


def test_targets_reshare_what_small_sources_cannot_take():
    assert mixing.targets([100, 100, 1], [1, 1, 1], 3) == pytest.approx([99, 99, 3])
    assert mixing.targets([0, 0], [1, 2], 3) == [0, 0]


def test_settling_keeps_words_and_chances():
    chances, sizes = np.full(40, 0.3), np.arange(1, 41)
    runs = np.array([mixing.settle(chances, sizes, np.random.default_rng(seed)) for seed in range(3000)])
    assert np.allclose(runs @ sizes, chances @ sizes)
    assert (((runs > 0) & (runs < 1)).sum(1) <= 1).all()
    assert np.abs(runs.mean(0) - 0.3).max() < 0.05


def test_benchmark_items_are_found_through_edits(spark):
    # Made-up test items: exact, with two changed characters, altered too much, absent, part of a word.
    item = prose(500, 40)
    edited = item[:50] + "#" + item[51:120] + item[121:]
    broken = "".join("#" if k % 8 == 0 else c for k, c in enumerate(item))
    rows = [(1, f"before {item.upper()} after", "s"), (2, f"x\n{edited}  y", "s"), (3, broken, "s"), (4, item.replace(" ", "\n "), "s")]
    items = spark.createDataFrame([(7, item), (8, prose(501, 40)), (9, "l"), (10, None), (11, ""), (12, item)], "item_id long, text string")
    docs = documents(spark, rows + texts())
    held = {(r["id"], r["item"], r["edits"]) for r in decontamination.contaminated(docs, items).collect()}
    assert held == {(d, i, e) for i in (7, 12) for d, e in ((1, 0), (2, 2), (4, 0))}
    assert Counter(r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()) == Counter(r[0] for r in rows + texts() if r[0] not in (1, 2, 4)), "all rows of other ids stay"


def test_items_are_found_as_by_plain_search(spark):
    # Made-up texts and items, short ones among them.
    import random

    pick = random.Random(9)
    docs = [(k, " ".join(pick.choice(["is", "forty", "two", "(forty", "two)", "a", "twofold", "ka", "Is"]) for _ in range(pick.randint(0, 60))), "s") for k in range(60)]
    texts_of = [" ".join((t or "").lower().split()) for _, t, _ in docs]
    items = ["is forty two", "two", "a a", "Forty  two", "old", "two)", *(t[5:5 + pick.randint(40, 70)] for t in texts_of if len(t) > 80)]
    want = set()
    for i, item in enumerate(" ".join(x.lower().split()) for x in items):
        for (key, _, _), text in zip(docs, texts_of, strict=True):
            edits = len(item) // 20
            if edits:
                hit = decontamination.closest(item, text)[0] <= edits
            else:
                places = [k for k in range(len(text)) if text.startswith(item, k)]
                hit = any(not (text[:k][-1:].isalnum() or text[k + len(item) :][:1].isalnum()) for k in places)
            if hit:
                want.add((key, i))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["id"], r["item"]) for r in decontamination.contaminated(documents(spark, docs), table).collect()}
    assert found == want and {i for _, i in want} >= {0, 1, 2, 3, 5}


def test_edit_distance_matches_the_full_table():
    import random

    pick = random.Random(2)
    for _ in range(500):
        item, text = ("".join(pick.choice("abc") for _ in range(n)) for n in (pick.randint(1, 14), pick.randint(0, 25)))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            now = [i]
            for j, d in enumerate(text, 1):
                now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (c != d)))
            row = now
        assert decontamination.closest(item, text)[0] == min(row)


def test_classifier_rejects_made_up_junk_and_keeps_prose(spark):
    rows = [(k, prose(k, 80) + ".", "s") for k in range(300)]
    junk = [(1000 + k, text, "s") for k in range(15) for text in (prose(k, 60).upper().replace(" ", "!! ") + "!!", " ".join([prose(k, 1)] * 60), prose(k, 60).replace(" ", "*** "), prose(k, 60).replace(" ", " | "))]
    kept = {r["doc_id"] for r in quality.keep_good(documents(spark, rows + junk + [(5000, None, None), (5001, "", None), (5002, "a b", None)])).collect()}
    assert kept == {*range(300), 5000, 5001, 5002}


def test_short_texts_get_votes_and_measured_steps():
    # Made-up texts of 8 to 16 words: prose, each word doubled, marks at word ends, bars between words.
    plain = prose(1, 8)
    rows = [plain, " ".join(f"{w} {w}" for w in plain.split()), plain.replace(" ", "*** "), plain.replace(" ", " | "), "a b", ""]
    offsets = np.cumsum([0, *(len(r.encode()) for r in rows)])
    seen = quality.measure(np.frombuffer("".join(rows).encode(), np.uint8), offsets)
    assert [np.base_repr(v, 3) for v in quality.vote(seen).tolist()] == ["221112", "221012", "220112", "220102", "222222", "222222"]
    row, slot, _ = quality.features(seen)
    steps = [set(slot[(row == k) & (slot >= quality.SLOTS)].tolist()) for k in range(len(rows))]
    assert steps[4] == steps[5] and all(s != steps[5] for s in steps[1:4])


def test_label_model_finds_who_is_right():
    rng = np.random.default_rng(4)
    good = rng.random(20_000) < 0.7
    votes = np.stack([np.where(rng.random(20_000) < np.where(good, 0.03, 0.6), 0, 1) for _ in quality.LIMITS], 1)
    codes = votes @ 3 ** np.arange(len(quality.LIMITS))[::-1]
    chances = quality.label_model(Counter(codes.tolist()))
    assert np.mean((np.array([chances[c] for c in codes.tolist()]) > 0.5) == good) > 0.95


@pytest.mark.parametrize(
    "run",
    [
        lambda d: simhash.near_duplicates(d),
        lambda d: repeats.remove_repeats(d),
        lambda d: language.score_texts(d, F.lit(False)),
        lambda d: sharding.shuffle_to_shards(d, 4),
        lambda d: mixing.mix(d),
        lambda d: quality.keep_good(d),
        lambda d: decontamination.contaminated(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    ],
    ids=["near duplicates", "repeats", "language", "shards", "mix", "quality", "benchmark"],
)
def test_empty_table_gives_empty_result(spark, run):
    assert run(documents(spark, [])).count() == 0


def test_null_ids_are_kept(spark):
    docs = documents(spark, [(None, prose(1, 80), "s"), (None, None, None), (2, prose(1, 80), "s"), (3, prose(4, 80), None)])
    assert quality.keep_good(docs).count() == 4
    assert {r["id"]: r["component"] for r in simhash.near_duplicates(docs).collect() if r["id"]} == {2: 2, 3: 3}
    assert [len(r["kept"]) for r in repeats.remove_repeats(docs).orderBy("id", "n_bytes").collect()][:2] == [0, 0]
    assert language.score_texts(docs, F.lit(False)).count() == sharding.shuffle_to_shards(docs, 2).count() == mixing.mix(docs).count() == 4
