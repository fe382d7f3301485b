"""Operators for training data against plain Python versions, on small rows with odd values.

All texts are made up for the tests.
"""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillstar.llm import (
    chat,
    exact_dedup,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    queries,
    token_files,
    tokens,
    top_k,
    toxicity,
    url_filter,
)
from tillstar.llm.components import components
from tillstar.llm.text import LOWER, WHITESPACE

DOCS = "doc_id long, text string, source string, size string"


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank and very long texts, copies, near copies, a repeated row, a null id, clashing column names."""
    base = words(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    rows = [
        (1, " ".join(base), "a", "x"),
        (2, "\n".join(base) + "\t", "a", None),
        (3, " ".join(near), "b", "x"),
        (4, None, "b", "x"),
        (5, "", None, "x"),
        (6, " \n ", None, "x"),
        (7, " ".join(words(2, 60_000)), "c", "x"),
        (8, "one two", "c", "x"),
        (8, "one two", "c", "x"),
        (None, "no id at all", "c", "x"),
        (9, "ONE two", "a", "x"),
        (10, "é\u0301 <|endoftext|> don't 3.14, ok...", "a", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_dedup_equals_grouping_by_text(docs, no_docs):
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    plain = lambda text: text.encode().translate(None, WHITESPACE)
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[plain(text)].append((-len(text), doc_id is None, doc_id or 0))
    expected = Counter(
        (i, min(g)[2], len(g), hashlib.sha256(plain(t)).hexdigest()) for i, t in texts if i is not None for g in [groups[plain(t)]]
    )
    for bits in (64, 2):  # with two bits, chunks clash and identifiers must be drawn anew
        found = exact_dedup.deduplicate(docs, bits).collect()
        assert Counter((r[0], r[1], r[2], r[4]) for r in found if r[0] is not None) == expected
        assert sum(r["kept"] for r in found) == len(groups)
    assert exact_dedup.deduplicate(no_docs).count() == 0


def test_chunks_depend_on_content_alone():
    data = "".join(words(3, 20_000)).encode()
    whole, shifted = exact_dedup.chunks(data), exact_dedup.chunks(b"new start" + data)
    assert b"".join(whole) == data
    assert len(set(whole) & set(shifted)) > 0.8 * len(whole)


def shingles(text: str | None) -> set:
    w = (text or "").encode().translate(LOWER).split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("block_nodes", [1 << 11, 3])
def test_near_duplicates_equal_all_pairs(spark, docs, no_docs, block_nodes, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block_nodes)  # the smaller one cuts meetings into blocks
    base = words(4, 120)
    chain = [(100 + i, " ".join(base[i * 4 :] + words(50 + i, i * 4)), "a", "x") for i in range(12)]
    # Around one text: some close to it, some at the edge of linking with it, and some that link to those only.
    edge = words(6, 150)
    chain += [(200 + i, " ".join(edge[: 150 - i] + words(70 + i % 3, i)), "a", "x") for i in range(0, 40, 2)]
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    all_docs = unique.unionByName(spark.createDataFrame(chain, DOCS))
    sets = {r["doc_id"]: shingles(r["text"]) for r in all_docs.collect()}
    reach = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    reach[a] = min(reach[a], reach[b])
    found = {tuple(r) for r in near_duplicates.groups(all_docs).collect()}
    assert found == {(i, len(s), reach[i]) for i, s in sets.items()}
    assert near_duplicates.groups(docs).count() == docs.count()
    assert near_duplicates.groups(no_docs).count() == 0


@pytest.mark.parametrize("split_bytes", [0, 1 << 23])  # with 0, all meetings stay whole
def test_only_near_copies_are_compared(spark, split_bytes, monkeypatch):
    """Unlike texts that quote one rare passage meet, but their texts need not move."""
    monkeypatch.setattr(near_duplicates, "COMMON", 1)  # so the passage counts as rare
    monkeypatch.setattr(near_duplicates, "SPLIT_BYTES", split_bytes)
    compared, compare = [], near_duplicates.compare
    monkeypatch.setattr(near_duplicates, "compare", lambda docs, met: compared.append(met.count()) or compare(docs, met))
    quoted = words(20, 60)
    texts = [" ".join(quoted + words(300 + i, 300)) for i in range(30)]
    texts += [texts[7] + " more", texts[7] + " or less"]
    found = near_duplicates.groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {**{i: i for i in range(30)}, 30: 7, 31: 7}
    assert compared[0] == 3 or split_bytes == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (85, 90), (7, 7)], "a long, b long")
    found = dict(tuple(r) for r in components(links).collect())
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 85: 80, 90: 80}


def test_repeated_lines_among_many_that_share_words(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MEETING", 8)  # most words are crowded then
    rng, known = np.random.default_rng(8), words(9, 60)
    lines = [list(rng.choice(known, rng.integers(1, 40))) for _ in range(150)]
    for line in lines[:100]:
        for changes in (1, 2, 3):
            lines.append([w if rng.random() > changes / len(line) else "new" for w in line])
    order = rng.permutation(len(lines))
    texts = [(i, "\n".join(" ".join(lines[j]) for j in order[i::20]), "a", "x") for i in range(20)]
    seen, expected = [], set()
    for doc_id, text, *_ in texts:
        for n, line in enumerate(text.split("\n")):
            own = set(line.split())
            if own:
                if any(100 * len(own & x) >= line_dedup.PERCENT * len(own | x) for x in seen):
                    expected.add((doc_id, n))
                seen.append(own)
    assert expected
    assert {tuple(r) for r in line_dedup.repeated_lines(spark.createDataFrame(texts, DOCS)).collect()} == expected


def test_short_lines_repeat_too(spark):
    rows = [(1, "menu\n\na b c d", "a", "x"), (2, "Menu\n\na b c d e\na b c", "a", "x"), (3, "a b x\nc b a\nmenu", "a", "x")]
    found = {tuple(r) for r in line_dedup.repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {(2, 0), (2, 2), (3, 1), (3, 2)}


def test_repeated_lines_equal_all_pairs(spark, docs, no_docs):
    line = words(5, 20)
    rows = [
        (1, "\n".join([" ".join(line), " ".join(words(6, 20)), "short line"]), "a", "x"),
        (2, "\n".join(["short line", " ".join(reversed(line)), " ".join(line[:18] + ["p", "q"])]), "a", "x"),
        (3, " ".join(line[:12] + words(7, 8)), "a", "x"),
    ]
    found = {tuple(r) for r in line_dedup.repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {(2, 0), (2, 1), (2, 2)}
    kept = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {1: rows[0][1], 2: "", 3: rows[2][1]}
    assert line_dedup.remove_repeated_lines(docs).columns == docs.columns
    assert line_dedup.repeated_lines(no_docs).count() == 0


def test_every_text_loses_its_repeated_lines(spark, tmp_root):
    rows = [(1, "menu\nfirst", "a", "x"), (2, "menu\nsecond\nmenu", "a", "x"), (3, None, "a", "x"), (4, "menu", "a", "x")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_root}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {tuple(r) for r in queries.texts_without_repeated_lines(spark, tmp_root).collect()}
    assert found == {(1, 0, digest("menu\nfirst")), (2, 2, digest("second")), (3, 0, None), (4, 1, digest(""))}


def test_texts_that_share_an_id_lose_only_their_own_lines(spark):
    rows = [(1, "menu"), (8, "menu\nA only here"), (8, "B only here\nmenu"), (8, "B only here\nmenu"), (8, None), (9, "A only here\nC")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, first_line int")
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == docs.columns
    texts = sorted((r["doc_id"], r["text"] or "") for r in found.collect())
    assert texts == [(1, "menu"), (8, ""), (8, "A only here"), (8, "B only here"), (8, "B only here"), (9, "C")]


def reference_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokens.vocabulary_file()).encode(text or "", add_special_tokens=False).ids


def test_case_changes_no_ids():
    texts = ["One TWO, <|EndOfText|> <|endoftext|>", "H\u0331i J\u030c H\u0331, Don't A.B.", None, "HELLO... Hello"]
    found = tokens.encoder(tokens.vocabulary_file()).encode(pa.array(texts), 2)
    assert [list(ids) for ids in found] == [[*reference_ids(t), 2] for t in texts]


def test_token_files_round_trip(spark, docs, no_docs, tmp_root):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    token_files.write(unique, f"{tmp_root}/ids", tokens.vocabulary_file())
    read = token_files.read(spark, f"{tmp_root}/ids").orderBy("doc_id").collect()
    texts, start = {r["doc_id"]: r["text"] for r in unique.collect()}, 0
    assert [r["doc_id"] for r in read] == sorted(texts)
    for r in read:
        assert r["ids"] == [*reference_ids(texts[r["doc_id"]]), 2]
        assert (r["start"], r["n_tokens"]) == (start, len(r["ids"]))
        start += len(r["ids"])
    token_files.write(no_docs, f"{tmp_root}/none", tokens.vocabulary_file())
    assert token_files.read(spark, f"{tmp_root}/none").count() == 0


def test_packing_places_every_piece_once(docs, no_docs):
    pieces = packing.token_pieces(docs, tokens.vocabulary_file())
    packed = packing.pack(pieces).collect()
    assert len(packed) == pieces.count()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= packing.CAPACITY
    ids = np.array([*reference_ids("one two"), 1], "<u4")
    assert {r["ids_crc32"] for r in packed if r["doc_id"] == 8} == {zlib.crc32(ids)}
    assert packing.pack(packing.token_pieces(no_docs, tokens.vocabulary_file())).count() == 0


def test_packing_needs_few_sequences():
    rng = np.random.default_rng(2)
    counts = np.bincount(np.clip(rng.lognormal(3.5, 1, 5000).astype(int), 1, 256), minlength=257)
    plan = packing.make_plan(counts)
    tokens_in_all = int(counts @ np.arange(257))
    least = -(-tokens_in_all // 256)
    assert least <= plan.sequences <= least + 2
    assert plan.by_program > 0.8 * tokens_in_all


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """By trying every place for every piece."""

    def most_needed(rest: list[int], gaps: list[int], best: int) -> int:
        if len(gaps) >= best or not rest:
            return min(best, len(gaps))
        for i in {gap: i for i, gap in enumerate(gaps) if gap >= rest[0]}.values():
            best = most_needed(rest[1:], [*gaps[:i], gaps[i] - rest[0], *gaps[i + 1 :]], best)
        return most_needed(rest[1:], [*gaps, capacity - rest[0]], best)

    return most_needed(sorted(lengths, reverse=True), [], len(lengths))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_packing_is_near_the_fewest_sequences(lengths):
    plan = packing.make_plan(np.bincount(lengths, minlength=21))
    assert plan.sequences <= fewest_sequences(lengths, 20) + 1


def test_best_fill_equals_all_choices():
    sizes, worth, most = np.array([3, 5, 7]), np.array([3.0, 5.5, 7.1]), np.array([4, 1, 2])
    choices = [np.array(c) for c in np.ndindex(5, 2, 3)]
    for capacity in range(1, 30):
        way = packing.best_fill(sizes, worth, most, capacity)
        assert way @ sizes <= capacity and (way <= most).all()
        assert way @ worth == pytest.approx(max(c @ worth for c in choices if c @ sizes <= capacity))


TURNS = "conv_id long, turn long, role string, text string, turns string"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="\\#</turn>pa \n", max_size=40), min_size=1, max_size=60))
def test_chat_format_reads_back(spark, texts):
    rows = [(i // 7, i, "assistant" if i % 3 else "user: \n#", t, "x") for i, t in enumerate(texts)]
    rows.append((-1, None, None, None, "x"))
    out = chat.format_conversations(spark.createDataFrame(rows, TURNS)).select(
        "conv_id", chat.parse(chat.formatted()).alias("turns"), chat.learnt().alias("learnt")
    )
    for r in out.collect():
        own = [(x[2] or "", x[3] or "") for x in rows if x[0] == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert r["learnt"] == "".join(t for role, t in own if role == "assistant")


def test_adjacent_turns_of_one_role_share_a_header(spark):
    rows = [(1, 2, "assistant", "b", "x"), (1, 1, "assistant", "a", "x"), (1, 0, "user", "q", "x")]
    text = chat.format_conversations(spark.createDataFrame(rows, TURNS)).select(chat.formatted()).first()[0]
    assert text == "### user\nq\n</turn>\n### assistant\na\n</part>\nb\n</turn>\n"


def test_top_k_equals_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 8) / 8]) for i in range(300)]
    rows += [(300, None), (301, [None, 1.0]), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (304, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").where(top_k.usable("embedding"))
    vectors = df.select("vec_id", top_k.quantised("embedding").alias("vector"))
    plain = {i: np.pad(np.floor(64 * np.array(v)).astype(int), (0, 8 - len(v))) for i, v in rows if i < 300 or i == 304}
    expected = set()
    for q in range(0, 300, 20):
        best = sorted((-int(plain[q] @ v), i) for i, v in plain.items() if i != q)[:20]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k.top_k(vectors, vectors.where("vec_id % 20 = 0 and vec_id < 300"), 20).collect()} == expected
    assert top_k.top_k(vectors.limit(0), vectors, 3).count() == 0


def test_mix_comes_near_its_targets(spark, docs, no_docs):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(1, 60)), "abcd"[min(3, i % 9)] if i % 50 else None, "x") for i in range(4000)]
    df = spark.createDataFrame(rows, DOCS)
    size = lambda frame: {r[0]: r[1] for r in frame.groupBy("source").agg(F.sum(mixing.word_count())).collect()}
    before, after = size(df), size(mixing.mix(df))
    weights = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    target, free, left = {}, set(before), sum(before.values())
    while True:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 3 * before[s]}
        if not full:
            break
        target |= {s: 3 * before[s] for s in full}
        left, free = left - sum(3 * before[s] for s in full), free - full
    target |= {s: level * weights[s] for s in free}
    assert all(abs(after[s] - target[s]) <= 60 for s in before)
    assert mixing.mix(df).exceptAll(mixing.mix(df)).count() == 0
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(no_docs).count() == 0


def test_mix_prefers_long_texts(spark):
    rows = [(i, "w " * (40 if i % 4 < 2 else 4), "ab"[i % 2], "x") for i in range(4000)]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS)).where("source = 'a'")
    taken = {r[0]: r[1] for r in mixed.groupBy(mixing.word_count()).count().collect()}
    # Two thirds of all words: the long texts have 10 times the chance of the short ones.
    assert 600 < taken[40] < 760 and taken[4] < 120


def test_toxicity_finds_unseen_misspellings(spark, docs, no_docs):
    plain = [" ".join(words(100 + i, 40)) for i in range(200)]
    bad = [t + " grumblewort" * 2 if i % 2 else t for i, t in enumerate(plain)]
    model = toxicity.train(bad, [i % 2 for i in range(200)])
    unseen = [" ".join(words(900 + i, 40)) for i in range(20)]
    assert (model.score(unseen) < 0.5).all()
    assert (model.score([t + " grumblewort grumblwort" for t in unseen]) >= 0.5).all()
    assert toxicity.score(docs, model).where("score between 0 and 1").count() == docs.count()
    none = toxicity.fit(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, none).select("score").distinct().count() == 1


def test_url_lists_keep_the_case_of_folders(spark):
    changes = [("WWW.bad.example/Private/", "block", "2024-01-01")]
    history = spark.createDataFrame(changes, "entry string, verdict string, at string").withColumn("at", F.to_date("at"))
    urls = [("http://www.Bad.example/Private/x",), ("http://www.bad.example/private/x",)]
    seen = spark.createDataFrame(urls, "url string").withColumn("fetched_at", F.lit("2024-02-01").cast("date"))
    assert {r["url"]: r["blocked"] for r in url_filter.judge(seen, history).collect()} == {urls[0][0]: True, urls[1][0]: False}


def test_url_lists_hold_as_of_the_fetch(spark):
    changes = [
        ("bad.example", "block", "2024-01-10"),
        ("bad.example", None, "2024-02-10"),
        ("Bad.example", "block", "2024-03-10"),
        ("www.bad.example/fine", "allow", "2024-01-01"),
        (None, "block", "2024-01-01"),
    ]
    captures = [
        (1, "http://www.bad.example/x", "2024-01-09"),
        (2, "http://www.bad.example/x", "2024-01-10"),
        (3, "HTTPS://u@WWW.bad.example:80/x?q", "2024-02-09"),
        (4, "http://bad.example", "2024-02-10"),
        (5, "http://www.bad.example/fine/page", "2024-04-01"),
        (6, "http://notbad.example/", "2024-04-01"),
        (7, None, "2024-04-01"),
        (8, "no url", None),
        (9, "http://bad.example", "2024-04-01"),
        (9, "http://bad.example", "2024-04-01"),
    ]
    history = spark.createDataFrame(changes, "entry string, verdict string, at string").withColumn("at", F.to_date("at"))
    seen = spark.createDataFrame(captures, "entry long, url string, day string").select(
        F.col("entry").alias("page"), "url", F.to_date("day").alias("fetched_at")
    )
    found = Counter((r["page"], r["blocked"]) for r in url_filter.judge(seen, history).collect())
    blocked = {2, 3, 9}
    assert found == Counter((c[0], c[0] in blocked) for c in captures)
    assert url_filter.judge(seen, history.limit(0)).where("blocked").count() == 0
