from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from plantgrid.llm.ordering import permuted, read_from, token_sequences, training_order
from plantgrid.llm.tokens import tokenizer_file


def test_permutation_is_complete_and_keyed():
    for count in (1, 2, 3, 5, 64, 1000, 4097):
        slots = permuted(np.arange(count), count, 7)
        assert sorted(slots) == list(range(count))
    assert list(permuted(np.arange(1000), 1000, 1)) != list(permuted(np.arange(1000), 1000, 2))


def test_shards_hold_every_token_once_and_can_be_resumed(docs_of):
    rows = [(i, f"word{i} again " * (i % 23)) for i in range(150)] + [(1, None), (2, ""), (3, "x"), (3, "x")]
    sequences = token_sequences(docs_of(rows), 16)
    shards = training_order(sequences, 16, key=5, per_shard=4)
    found = {r.slot: np.frombuffer(r.ids, "<u2").tolist() for r in read_from(shards, 0).collect()}
    assert sorted(found) == list(range(sequences.count()))
    assert all(len(ids) == 16 for ids in found.values())
    plain = Tokenizer.from_file(tokenizer_file())
    want = Counter(t for _, text in rows for t in plain.encode(text or "", add_special_tokens=False).ids)
    got = Counter(t for ids in found.values() for t in ids)
    assert got[1] >= len(rows)
    del got[1]
    assert got == want
    sizes = [r.sequences for r in shards.orderBy("shard").collect()]
    assert set(sizes[:-1]) == {4} and sizes[-1] <= 4
    assert {r.slot: np.frombuffer(r.ids, "<u2").tolist() for r in read_from(shards, 11).collect()} == {
        slot: ids for slot, ids in found.items() if slot >= 11
    }
    assert training_order(token_sequences(docs_of(rows).limit(0), 16), 16).count() == 0


def test_tokenizer_beyond_sixteen_bits_stops_the_run(docs_of, tmp_path):
    def sequences(largest):
        # texts with "<|" go to the tokenizer whole, so a made-up word list will do
        words = Tokenizer(models.WordLevel({"[UNK]": 0, "word": largest}, unk_token="[UNK]"))
        words.pre_tokenizer = pre_tokenizers.Whitespace()
        words.save(str(tmp_path / f"{largest}.json"))
        return token_sequences(docs_of([(1, "<| word")]), 4, str(tmp_path / f"{largest}.json"))

    (only,) = sequences(65_535).collect()
    assert np.frombuffer(only.ids, "<u2").tolist() == [0, 65_535, 1, 1]
    with pytest.raises(Exception, match="16 bits"):
        sequences(65_536)
