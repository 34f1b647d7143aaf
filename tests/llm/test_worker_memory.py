"""What a worker keeps from task to task stays small."""

from __future__ import annotations

import copy

from countylens.llm import bytetext as bt
from countylens.llm import sentencepiece_codec as sp


def test_copies_of_a_model_share_one_codec():
    model = sp.PieceModel(pieces=[("<unk>", 0.0, sp.UNKNOWN), ("a", 0.0, sp.NORMAL), ("b", 0.0, sp.NORMAL)], kind=sp.BPE)
    assert sp._codec(model) is sp._codec(copy.deepcopy(model))


def test_one_table_of_powers_serves_all_lengths():
    long = bt.powers(300_000)[0]
    assert len(long) >= 300_000
    assert bt.powers(10)[0] is long
