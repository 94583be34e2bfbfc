"""Packing, token store, benchmark overlap and near duplicates against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shelfmark.llm import decontamination, packing, perfect_hash, simhash, token_store
from shelfmark.llm.queries import tokenizer_file
from shelfmark.llm.storage import stored
from shelfmark.llm.tokens import encode, word_ids
from shelfmark.session import new_work_dir

WORDS = "the lamp of an old river, was. it's LIT by Été 42 straße o'clock".split()


def texts(n: int, seed: int = 1) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS, k=pick.randint(1, 60))) for _ in range(n)]


ODD = [None, "", " \n ", "one", "ünï <|endoftext|> ̈x\x1fy\xa0z", "word " * 3000]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    found = [*enumerate([*texts(40), *ODD])]
    return [*found, found[3], found[3], (5, "another text under a used id"), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # An extra column by the name of a result column is in no one's way.
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, sequence_id string")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def test_ids_are_those_of_the_whole_text(tokenizer):
    words = word_ids(tokenizer_file())
    for text in [*texts(50), *ODD, "x..., y.. ΑΣ. İx ǅ", "a  b\r\nc\t d"]:
        assert encode(text, words).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_all_ids_and_leave_no_gaps(docs, rows, tokenizer):
    capacity = 64
    packed = packing.pack_pieces(packing.encode_pieces(docs, tokenizer_file(), capacity), capacity).collect()
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(doc_id, i // capacity, i, ids[i : i + capacity]) for i in range(0, len(ids), capacity)]
    found = [(r.doc_id, r.piece, r.start, np.frombuffer(r.token_ids, "<u4").tolist()) for r in packed]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    places = defaultdict(list)
    for row in packed:
        places[row.sequence_id].append((row.offset, row.length))
    for sequence in places.values():
        ends = np.cumsum([length for _, length in sorted(sequence)])
        assert [offset for offset, _ in sorted(sequence)] == [0, *ends[:-1]] and ends[-1] <= capacity


def fewest_bins(sizes: list[int], capacity: int) -> int:
    """By trying every place for every piece."""
    best = len(sizes)

    def place(i: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= sizes[i]:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, tuple(sorted([*rest, room - sizes[i]])))
        place(i + 1, tuple(sorted([*rooms, capacity - sizes[i]])))

    place(0, ())
    return best


def test_dominating_sets_never_cost_a_sequence():
    pick = random.Random(3)
    for _ in range(150):
        sizes = sorted((pick.randint(1, 12) for _ in range(pick.randint(1, 8))), reverse=True)
        left = packing.Lengths(Counter(sizes))
        fixed = sum(times for _, times in packing.reduce_by_dominance(left, 12))
        rest = sorted(Counter(left.counts).elements(), reverse=True)
        assert fixed + fewest_bins(rest, 12) == fewest_bins(sizes, 12)


def test_packing_of_nothing_and_of_impossible_lengths(spark, docs):
    assert packing.pack_pieces(packing.encode_pieces(docs.limit(0), tokenizer_file())).count() == 0
    with pytest.raises(ValueError, match="length"):
        packing.pack_pieces(spark.createDataFrame([(0,)], "length long"))


def test_token_store_round_trip(spark, docs, rows, tokenizer):
    store = token_store.write_store(docs, tokenizer_file(), new_work_dir(spark, "store"))
    keys = spark.createDataFrame([(i,) for i in [*range(60), 3, None]], "doc_id long")
    found = {r.doc_id: (r.start, np.frombuffer(r.token_ids, "<u4").tolist()) for r in token_store.read_documents(store, keys).collect()}
    assert set(found) == {doc_id for doc_id, _ in rows if doc_id is not None}
    for doc_id, (start, ids) in found.items():
        own = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows if i == doc_id]
        before = [t for i, t in rows if i is None or i < doc_id]
        assert ids in own
        assert start == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in before)
    empty = token_store.write_store(docs.limit(0), tokenizer_file(), new_work_dir(spark, "store"))
    assert token_store.read_documents(empty, keys).count() == 0


def test_perfect_hash_numbers_are_dense():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    assert sorted(perfect_hash.number(keys, *perfect_hash.build(keys))) == [*range(len(keys))]


def test_benchmark_overlap(spark, rows):
    pick = random.Random(5)
    items = [(i, " ".join(pick.choices(["red", "Fox", "42", "é", "runs"], k=n))) for i, n in enumerate([14, 10, 3, 25, 0])]
    items += [(7, None), (1, items[1][1]), (None, "only null owns this")]
    made = [(100 + i, f"{t[:40]} {items[i % 4][1]} {t[40:80]} {items[(i + 1) % 4][1]}") for i, t in enumerate(texts(12, 2))]
    made.append((200, " ".join(items[0][1].split()[:6] + ["gap"] + items[0][1].split()[6:])))
    table = [*rows, *made]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(docs, benchmark).collect()
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = []
    for doc_id, text in table:
        own, hit, by = words(text), set(), set()
        for item_id, item in items:
            wanted = words(item)
            width = min(10, len(wanted))
            for at in range(len(own) - width + 1 if width else 0):
                if any(own[at : at + width] == wanted[i : i + width] for i in range(len(wanted) - width + 1)):
                    hit |= {*range(at, at + width)}
                    by |= {str(item_id)} - {"None"}
        expected.append((doc_id, len(own), len(hit), sorted(by), bool(hit)))
    assert sorted(map(str, expected)) == sorted(
        str((r.doc_id, r.n_words, r.n_hit, list(r["items"]), r.contaminated)) for r in found
    )
    assert "0" in next(r.near_items for r in found if r.doc_id == 200)
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0
    assert not decontamination.contamination(docs, benchmark.limit(0)).filter("contaminated").count()


def test_near_duplicate_groups(spark):
    pick = random.Random(7)
    base = [pick.getrandbits(64) for _ in range(60)]
    prints = [*base, 0, 0, 2**64 - 1]
    for value in base[:20]:  # chains of near copies
        for _ in range(6):
            for bit in pick.sample(range(64), pick.randint(1, 5)):
                value ^= 1 << bit
            prints.append(value)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    rows = stored(spark.createDataFrame([*enumerate(signed)], "doc_id long, fingerprint long"), "prints")
    group = [*range(len(prints))]
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows).collect()}
    assert found == dict(enumerate(group))
    # Crowded places are compared block by block, with the same links.
    links = simhash.links(rows.select("fingerprint").distinct(), block=2).collect()
    joined = {s: {s} for s in signed}
    for a, b in links:
        if joined[a] is not joined[b]:
            joined[a] |= joined[b]
            joined.update(dict.fromkeys(joined[b], joined[a]))
    assert all(joined[s] == {other for other, g in zip(signed, group) if g == group[i]} for i, s in enumerate(signed))
    # Ids may be null or repeated, and an older result is replaced.
    again = spark.createDataFrame([(None, 1, 5), (None, 3, 5), (9, 3, 5), (9, -1, 5), (None, 1 << 40, 5), (None, (1 << 40) + 1023, 5)], "doc_id long, fingerprint long, component_id long")
    found = simhash.near_duplicate_groups(stored(again, "prints"))
    assert sorted(map(str, found.select("fingerprint", "component_id").collect())) == sorted(
        f"Row(fingerprint={p}, component_id={c})" for p, c in [(1, 9), (3, 9), (3, 9), (-1, 9), (1 << 40, 9), ((1 << 40) + 1023, None)]
    )


def test_simhash_of_whole_texts():
    for text in [*texts(20), *ODD]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) % 2**64 == expected
