"""Best-fit packing: plans against plain best fit on random lengths, and whole documents on odd rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from trailhead.llm.bestfit import Places, pack_best_fit, plan_sequences
from trailhead.llm.wordbpe import tokenizer_path, word_tokenizer

WORD_FILE = "word_bpe_49k.json"


def best_fit_decreasing(lengths, limit):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else limit) - length)
    return len(gaps)


@pytest.mark.parametrize("limit", [1, 12, 64, 100])
def test_plans_are_as_short_as_plain_best_fit(limit):
    random = np.random.default_rng(limit)
    for trial in range(60):
        top = limit if trial % 3 else max(1, limit // 3)
        lengths = random.integers(1, top + 1, int(random.integers(0, 200))).tolist()
        plan = plan_sequences(Counter(lengths), limit)
        assert Counter(length for n, pieces in plan for length, times in pieces for _ in range(n * times)) == Counter(lengths)
        assert all(sum(length * times for length, times in pieces) <= limit for _, pieces in plan)
        assert sum(n for n, _ in plan) <= best_fit_decreasing(lengths, limit) + 1

        places, taken = Places(plan), defaultdict(list)
        for length, n in Counter(lengths).items():
            for sequence, offset in zip(*places.find(np.full(n, length), np.arange(n))):
                taken[int(sequence)].append((int(offset), length))
        for pieces in taken.values():
            ends = np.cumsum([0] + [length for _, length in sorted(pieces)])
            assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= limit


def test_documents_stay_whole_where_they_fit(spark):
    # Made-up texts: null, empty, one that fills many sequences, and repeated rows over several partitions.
    texts = [None, "", "one two three", "word " * 1000, "日本語 " * 20, *["a few words more"] * 40, "short"]
    rows = [(i, text, 5) for i, text in enumerate(texts)] + [(None, "no id", 5), (2, texts[2], 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(4)
    pieces = pack_best_fit(documents, tokenizer_path(WORD_FILE), end_id=0, limit=64).collect()
    tokenizer = word_tokenizer(tokenizer_path(WORD_FILE)).tokenizer

    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = sorted(found[doc_id], key=lambda p: p.piece)[:: 2 if doc_id == 2 else 1]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in parts), "<u4").tolist() == ids
        assert [(p.piece, p.start, p.length) for p in parts] == [
            (i, start, min(64, len(ids) - start)) for i, start in enumerate(range(0, len(ids), 64))]
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= -(-sum(p.length for p in pieces) // 64) + 1


def test_no_documents(spark):
    assert pack_best_fit(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path(WORD_FILE), end_id=0).count() == 0
