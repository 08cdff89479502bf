"""Operators on texts against plain restatements, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from array import array

import numpy as np
import pytest

from fleetgap.llm import decontamination, line_dedup, packing, personal_data, simhash, text_pieces, token_counts
from fleetgap.operators.components import connected_components
from fleetgap.sources.storage import store_parquet

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu don't Éclair 42 x<|endoftext|>y".split()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(60)]
    odd = [None, "", " ", "\n\n", "a", "  two  spaces \t\n x", "中文没有空格", "word " * 30_000]
    return [*made, *odd, made[0], made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, key long").repartition(3)


def test_token_counts_equal_the_tokenizer(docs, texts):
    definition = text_pieces.tokenizer_file("byte_bpe_50k.json")
    whole = text_pieces.load_tokenizer(definition)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, definition).collect()}
    for i, text in enumerate(texts):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 512)


def test_packing_keeps_every_token_and_leaves_no_gaps(docs, texts):
    definition = text_pieces.tokenizer_file("word_bpe_49k.json")
    whole = text_pieces.load_tokenizer(definition)
    rows = packing.pack_documents(docs, definition, capacity=64).collect()
    expected = []
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        for n, start in enumerate(range(0, len(ids), 64)):
            own = ids[start : start + 64]
            expected.append((i, n, start, len(own), zlib.crc32(array("I", own).tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_plan_fills_gaps_exactly_where_lengths_allow():
    available = np.zeros(11, np.int64)
    available[[10, 7, 3, 5, 4, 1]] = [2, 3, 3, 1, 1, 1]
    plan = packing.plan_sequences(available, 10)
    assert all(sum(n * k for n, k in lengths.items()) == 10 for lengths, _ in plan)
    assert sum(times for _, times in plan) == 6


def test_near_duplicates_against_all_pairs(spark, docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
        hashes = [simhash_of(s) for s in shingles]
        assert prints[i] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    lowest = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in rows} == lowest


def simhash_of(shingle: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(shingle.encode(), 42)


def smallest_reachable(values: dict, linked) -> dict:
    label = {k: k for k in values}
    moved = True
    while moved:
        moved = False
        for a in values:
            for b in values:
                if label[b] < label[a] and linked(values[a], values[b]):
                    label[a], moved = label[b], True
    return label


def test_large_probe_groups_are_linked_across_blocks(spark):
    rng = random.Random(7)
    values = set()
    for base in (0, 0x7FFF00FF00FF00FF):
        for _ in range(150):
            flipped = base
            for bit in rng.sample(range(63), rng.randint(0, 6)):
                flipped ^= 1 << bit
            values.add(flipped)
    links = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in values], "print long"), 4, block=20)
    got = {v: v for v in values} | dict(map(tuple, connected_components(links).collect()))
    assert got == smallest_reachable({v: v for v in values}, lambda a, b: (a ^ b).bit_count() <= 4)


def test_components_of_a_long_chain(spark):
    chain = [0, *range(1000, 0, -1)]
    links = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == dict.fromkeys(range(1, 1001), 0)


def test_benchmark_overlap_counts_words_in_passages(spark):
    item = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"Before, {item.upper()}! after"), (2, " ".join(item.split()[:12])), (3, "x short item y"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (10, item)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_overlap(docs, items).collect()}
    assert (got[1].n_words, got[1].n_hit, sorted(got[1]["items"]), got[1].longest_match) == (22, 20, [7, 10], 20)
    assert (got[2].n_hit, got[3].n_hit, got[3]["items"]) == (0, 2, [8])
    assert [tuple(s) for s in got[3].spans] == [(1, 3)]
    assert (got[4].n_words, got[5].n_hit) == (0, 0)
    assert decontamination.benchmark_overlap(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_benchmark_items_without_id_are_hits(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"before {item}")], "doc_id long, text string")
    items = spark.createDataFrame([(None, item), (8, "other item")], "item_id long, text string")
    (got,) = decontamination.benchmark_overlap(docs, items).collect()
    assert (got.n_hit, got["items"], got.longest_match) == (20, [], 20)


def test_shared_passages_stay_in_their_first_document(spark):
    rng = random.Random(3)

    def sentence(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)) + "."

    passage = " ".join(sentence(12) for _ in range(5))
    heading = sentence(9)
    own = [sentence(30) for _ in range(6)]
    rows = [
        (1, f"{heading}\n{own[0]}"),
        (2, f"{own[1]}\n{passage}\n{own[2]}"),
        (3, f"{heading}\n{own[3]} {passage}"),
        (4, f"{heading}\n{own[4]}"),
        (5, None),
        (None, passage),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == dict(rows) | {3: f"{heading}\n{own[3]}", None: ""}
    assert line_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_what_finds_shared_passages_leaves_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    rng = random.Random(5)
    passage = _sentence(rng, 40)
    before = shuffled()
    found = line_dedup.remove_repeated_passages(spark.createDataFrame([(1, passage), (2, passage)], "doc_id long, text string"))
    assert shuffled() <= before
    assert {r.doc_id: r.text for r in found.collect()} == {1: passage, 2: ""}


def test_passages_equal_a_search_of_every_run(spark):
    rng = random.Random(6)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 14))) + rng.choice([".", "", ","]) for _ in range(14)]
    rows = [(i, rng.choice(["\n", " "]).join(rng.choices(lines, k=rng.randint(0, 14)))) for i in range(60)]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect()}
    earlier: set[tuple[str, ...]] = set()
    removed_words = 0
    for i, text in rows:
        chunks = [(content, n) for content, n, _ in line_dedup.line_chunks(text) if n]
        runs = {
            (a, b): tuple(content for content, _ in chunks[a:b])
            for a in range(len(chunks))
            for b in range(a + 1, len(chunks) + 1)
            if sum(n for _, n in chunks[a:b]) >= 12
        }
        gone = {k for (a, b), run in runs.items() if run in earlier for k in range(a, b)}
        kept = [word for k, (content, _) in enumerate(chunks) if k not in gone for word in content.split()]
        assert (got[i].text.split(), got[i].removed_words) == (kept, sum(chunks[k][1] for k in gone))
        earlier.update(runs.values())
        removed_words += got[i].removed_words
    assert removed_words > 1000


def test_first_copy_of_a_passage_keeps_its_common_lines(spark):
    rng = random.Random(4)
    sentences = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(20)) + "." for _ in range(4)]
    common = "A common line that many of these documents have."
    passage = "\n".join([*sentences[:2], common, *sentences[2:]])
    docs = spark.createDataFrame([(1, common), (2, passage), (3, passage)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == {1: common, 2: passage, 3: ""}


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)) + "."


@pytest.mark.parametrize(("sentences", "words"), [(5, 20), (2, 28)])
def test_passage_goes_though_each_sentence_was_seen_alone_before(spark, sentences, words):
    rng = random.Random(6)
    notice = [_sentence(rng, words) for _ in range(sentences)]
    own = [_sentence(rng, 30) for _ in range(2)]
    rows = [*enumerate(notice), (10, " ".join([own[0], *notice])), (11, " ".join([own[1], *notice]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == dict(rows) | {11: own[1]}


def test_passage_of_short_lines_goes_whole(spark):
    rng = random.Random(7)
    rows = []
    for i in range(0, 80, 2):
        verse = [_sentence(rng, 5) for _ in range(7 + i % 5)]
        around = [[_sentence(rng, 5) for _ in range(6)] for _ in range(4)]
        rows += [(i, "\n".join([*around[0], *verse, *around[1]])), (i + 1, "\n".join([*around[2], *verse, *around[3]]))]
        rows[-1] += ("\n".join(around[2] + around[3]),)
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == {row[0]: row[-1] for row in rows}


def test_rows_that_share_a_key_get_their_own_repeated_passages_only(spark, monkeypatch):
    rng = random.Random(8)
    passages = [_sentence(rng, 35) for _ in range(50)]  # no shorter run has enough words
    rows = [*enumerate(passages), *((None, text) for text in passages * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stored = []

    def store(df, path):
        stored.append(store_parquet(df, path))
        return stored[-1]

    monkeypatch.setattr(line_dedup, "store_parquet", store)
    got = line_dedup.remove_repeated_passages(docs).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted([*enumerate(passages), *[(None, "")] * 150], key=str)
    lists = [value for row in stored[-1].collect() for value in row if isinstance(value, list)]
    assert max(map(len, lists)) == 1


def test_passages_that_begin_and_end_within_sentences_go(spark):
    rng = random.Random(9)
    rows, shared = [], {}
    for i in range(0, 200, 2):
        words = [_sentence(rng, 60)[:-1].split() for _ in range(5)]
        passage = " ".join(words[0])
        rows += [(i + k, " ".join([*words[1 + 2 * k], passage, *words[2 + 2 * k]])) for k in (0, 1)]
        shared[i + 1] = (words[0], words[3], words[4])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs).collect()}
    # Bounds chosen by content can lie far inside a passage without lines and sentences, but seldom do.
    assert sum(got[i].removed_words > 0 for i in shared) >= 98
    for i, text in rows:
        if i not in shared or not got[i].removed_words:
            assert (got[i].text, got[i].removed_words) == (text, 0)
            continue
        passage, before, after = shared[i]
        left = got[i].text.split()
        assert left[:60] == before and left[-60:] == after
        assert 35 <= got[i].removed_words == 180 - len(left)


def test_chunks_do_not_depend_on_the_texts_beside_them():
    rng = random.Random(10)
    texts = ["".join(rng.choices("ab.é  \n", k=rng.randint(0, 90))) for _ in range(400)] + [None, "", "x" * 5000, "a " * 3000]
    together = line_dedup.windows(texts, 5)
    for i, text in enumerate(texts):
        alone = line_dedup.windows([text], 5)
        assert sorted(alone.digest.tolist()) == sorted(together.digest[together.text == i].tolist())


@pytest.mark.parametrize("text", ["", "\n", "a\nb\n\nc", "One. Two! " * 30, "long line of more than eight words in all\nx\n"])
def test_chunks_give_the_text_back(text):
    assert "".join(content + end for content, _, end in line_dedup.line_chunks(text)) == text


def test_planted_personal_data_is_found_whole(spark):
    # All values are made up.
    planted = {
        "email": "jo.doe+x@mail.example.org",
        "ip": "192.0.2.77",
        "card": "5500-0000-0000-0004",
        "phone": "+44 20 7946 0018",
        "iban": "GB82 WEST 1234 5698 7654 32",
        "access_key": "AKIA" + "Q7" * 8,
        "secret": "04dbebab91ab85687d33eeaaf9ac699e1188f962",
        "local_phone": "(212) 555-0147",
        "national_id": "078-05-1120",
    }
    before = {"secret": 'token = "', "local_phone": "call ", "national_id": "SSN "}
    rng = random.Random(2)
    texts = []
    for i in range(200):
        kind = [*planted][i % len(planted)]
        start = f"{' '.join(rng.choices(WORDS, k=i))} {before.get(kind, ': ')}"
        texts.append((i, f'{start}{planted[kind]}" and {WORDS[i % 9]}', kind, len(start)))
    docs = spark.createDataFrame([(i, text) for i, text, _, _ in texts], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {i: [(kind, start, start + len(planted[kind]))] for i, _, kind, start in texts}


def test_personal_data_needs_checksums_or_context(spark):
    # All numbers, names and addresses are made up or published test values.
    text = (
        "é a.b@example.com, 10.0.0.1 10.0.0.999 x 4111 1111 1111 1111 x 4111 1111 1111 1112 x +1 (212) 555-0100 "
        "DE89 3704 0044 0532 0130 00 DE88 3704 0044 0532 0130 00, call 212 555 0101. Then, after many other words, 212 555 0102"
    )
    docs = spark.createDataFrame([(1, text), (2, None), (3, "7" * 50_000)], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in got[1]] == [
        ("email", "a.b@example.com"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("local_phone", "212 555 0101"),
    ]
    assert not got[2] and not got[3]
