from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from plantgrid.llm.packing import best_fit, placed, token_pieces
from plantgrid.llm.tokens import encoder, tokenizer_file


def one_by_one(lengths, capacity):
    """Plain best fit in falling order: the number of sequences."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, left in enumerate(room) if left >= length]
        if fits:
            room[min(fits, key=room.__getitem__)] -= length
        else:
            room.append(capacity - length)
    return len(room)


def test_plan_equals_plain_best_fit_and_never_overlaps():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.choice([7, 20, 64])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 300))]
        used = defaultdict(list)
        ranks = Counter()
        for length, first, last, sequence, each, offset in best_fit(Counter(lengths), capacity):
            assert first == ranks[length]
            ranks[length] = last
            for i in range(last - first):
                used[sequence + i // each].append((offset + i % each * length, length))
        assert ranks == Counter(lengths)
        assert len(used) == one_by_one(lengths, capacity)
        for places in used.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= capacity


def test_words_remembered_give_the_tokenizers_ids():
    rng = random.Random(1)
    signs = ["a", "B", "'S", "'ll", "İ", "Σ", "ς", "é", "é", "²", "Ⅷ", "1", "23", " ", "\n", "\x1f", "\xa0", "​", "<|endoftext|>", "_", "-", "日本", "ß", "K", "ſ", "😀"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    plain = Tokenizer.from_file(tokenizer_file())
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(tokenizer_file()).encode(texts)]
    assert found == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_a_small_memory_holds_few_words_and_gives_the_same_ids():
    texts = [f"Word{i} and word{i // 2}, it's {i}" for i in range(4000)]
    small = encoder(tokenizer_file(), 500)
    found = list(small.encode(texts))
    assert len(small.words) <= 500 + small.together // 2
    assert len(small.words) < 2000
    assert found == list(encoder(tokenizer_file()).encode(texts))


def test_pieces_round_trip_through_their_places(docs_of):
    rows = [(i, "word " * (i % 40)) for i in range(100)] + [(200, None), (201, ""), (202, "a b c"), (202, "a b c"), (None, "x")]
    pieces = token_pieces(docs_of(rows), capacity=16)
    found = placed(pieces, 16).collect()
    assert len(found) == pieces.count()
    sequences, documents = defaultdict(dict), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 16
        for i, token in enumerate(ids):
            assert r.offset + i not in sequences[r.sequence_id]
            sequences[r.sequence_id][r.offset + i] = token
        documents[r.doc_id].append((r.start, ids))
    assert sum(map(len, sequences.values())) == sum(r.length for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in sequences.values())
    plain = Tokenizer.from_file(tokenizer_file())
    for doc, text in rows:
        if doc != 202:
            joined = [t for _, ids in sorted(documents[doc]) for t in ids]
            assert joined == plain.encode(text or "", add_special_tokens=False).ids + [1]
    assert placed(token_pieces(docs_of(rows).limit(0))).count() == 0
