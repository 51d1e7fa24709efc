import hashlib

import numpy as np

from strewnfield.llm.syncmers import K, S, _MULTIPLIER, _mix, anchors, as_text, compare_with_edits, edited_text, likeness, sketch


def points(text):
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def test_anchors_are_closed_syncmers():
    text = "the quick brown fox jumps over the lazy dog, and then it sleeps"
    inner = []
    for i in range(len(text) - S + 1):
        value = np.zeros(1, "u8")
        for character in text[i : i + S]:
            value = value * _MULTIPLIER + np.uint64(ord(character) + 1)
        inner.append(int(_mix(value)[0]))
    wanted = [i for i in range(len(text) - K + 1) if min(inner[i : i + K - S + 1]) in (inner[i], inner[i + K - S])]
    assert anchors(points(text))[0].tolist() == wanted


def test_a_passage_has_the_same_anchors_anywhere():
    passage = "this passage is found in two documents at different places"
    (at, hashes), (at_b, hashes_b) = anchors(points(passage)), anchors(points("something else first. " + passage))
    assert dict(zip(at + 22, hashes)).items() <= dict(zip(at_b, hashes_b)).items()


def test_likeness():
    a, b = sketch("one text about rivers and lakes " * 3), sketch("nothing in common with it at all, I say")
    assert likeness(a, a) == 1 and likeness(a, b) < 0.1 and likeness(sketch(""), sketch("")) == 1


def test_every_document_meets_the_next(odd_documents, odd_rows, no_documents):
    for rows_per_task in (3, 1000):
        found = compare_with_edits(odd_documents, rows_per_task).collect()
        order = sorted(odd_rows, key=lambda row: (-1 if row[0] is None else row[0]))
        texts = [row[1] or "" for row in order]
        edited = [edited_text(text, texts[(i + 1) % len(texts)]) for i, text in enumerate(texts)]
        wanted = sorted((str(row[0]), len(text), hashlib.sha256(new.encode()).hexdigest(), as_text(sketch(text)), as_text(sketch(new))) for row, text, new in zip(order, texts, edited))
        assert sorted((str(row.doc_id), *row[1:5]) for row in found) == wanted
        assert all(0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1 for row in found)
    assert compare_with_edits(no_documents).count() == 0
