import random
import re
from collections import Counter

import numpy as np
import xxhash

from strewnfield.llm import simhash as operator


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=3):
    """Smallest index that each print reaches, by comparing all pairs."""
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits:
                    root[i] = min(root[i], root[j])
    return root


def test_groups_are_those_of_all_pairs(spark, odd_documents, no_documents):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = draw.choices(words, k=400)
    texts = [(100 + i, " ".join(base[:j] + ["new"] + base[j + 1 :])) for i, j in enumerate(draw.choices(range(400), k=30))]
    texts += [(200 + i, " ".join(draw.choices(words, k=20))) for i in range(20)]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    found = operator.near_duplicates(documents).collect()
    rows = [(row.doc_id, row.text) for row in documents.collect()]
    prints = [plain_simhash(text) for _, text in rows]
    root = plain_groups(prints)
    smallest = {r: min((i for (i, _), other in zip(rows, root) if other == r and i is not None), default=None) for r in root}
    assert Counter(map(tuple, found)) == Counter((i, f"{p:016x}", smallest[r]) for (i, _), p, r in zip(rows, prints, root))
    assert operator.near_duplicates(no_documents).count() == 0


def test_a_chain_of_close_fingerprints_is_one_group_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(operator, "TILE_ROWS", 4)
    chain = [(1 << 3 * i) - 1 for i in range(20)]
    prints = spark.createDataFrame([(p,) for p in chain], "fingerprint long")
    links = operator.close_fingerprints(prints, 3)
    components = operator.connected_components(links).collect()
    assert {row.component for row in components} == {0} and {row.node for row in components} == set(chain)


def test_forest_connects_what_pairs_connect():
    draw = np.random.default_rng(5)
    near = np.uint64(12345) ^ (np.uint64(1) << draw.integers(0, 12, 300).astype("u8")) ^ (np.uint64(1) << draw.integers(0, 12, 300).astype("u8"))
    prints = np.unique(np.concatenate([near, draw.integers(0, 1 << 63, 50, "u8")]))
    links = operator.forest_links(prints, np.zeros(len(prints), "i8"), 3)
    assert len(links) == len(prints) - len(set(plain_groups([int(p) for p in prints])))


def test_one_document_of_each_group_stays(odd_documents):
    kept = operator.one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((row.doc_id is not None, row.doc_id or 0) for row in kept.collect()) == [(False, 0), (True, 1), (True, 4), (True, 5), (True, 6), (True, 7)]
