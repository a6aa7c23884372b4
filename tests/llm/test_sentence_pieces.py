"""Encoding into sentence pieces against the original library, for both kinds of vocabulary."""

from __future__ import annotations

import os
import random
import time

import pytest

from postlens.llm.sentence_pieces import LONG_WORD, MODEL_FILE, Pieces


def unigram_vocabulary(path: str, with_bytes: bool) -> str:
    """Writes a made-up vocabulary: substrings over a small alphabet with random scores.

    Scores are multiples of 1/64, so that sums are exact in any precision and paths of equal score are real ties.
    """
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    model, chance = ModelProto(), random.Random(3)
    kinds = ModelProto.SentencePiece
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = with_bytes
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    for name, kind in (("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)):
        model.pieces.add(piece=name, score=0.0, type=kind)
    if with_bytes:
        for value in range(256):
            model.pieces.add(piece=f"<0x{value:02X}>", score=0.0, type=kinds.BYTE)
    parts = {"".join(chance.choices("abcé", k=chance.randint(1, 6))) for _ in range(300)} | set("abc▁")
    for part in sorted(parts | {"▁" + x for x in sorted(parts)[:80] if x != "▁"}):
        model.pieces.add(piece=part, score=-chance.randint(64, 768) / 64, type=kinds.NORMAL)
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    return path


@pytest.mark.parametrize("with_bytes", [True, False])
def test_unigram_search_matches_the_library(tmp_path, with_bytes):
    from sentencepiece import SentencePieceProcessor

    path = unigram_vocabulary(str(tmp_path / "unigram.model"), with_bytes)
    chance = random.Random(4)
    texts = ["".join(chance.choices("aaabbbcccéx漢 ", k=chance.randint(1, 60))) for _ in range(500)]
    texts += ["", " ", "  a", "xx漢 x漢", "abc" * 2000]
    library = SentencePieceProcessor(model_file=path)
    assert [x.tolist() for x in Pieces(path).encode(texts)] == library.encode(texts)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabularies")
def test_long_words_match_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    chance = random.Random(5)
    texts = ["".join(chance.choices(letters, k=size)) for size in (LONG_WORD - 1, LONG_WORD, 5000) for letters in ("aeinrst", "a", "ABCDEFabcdef0123456789+/", "漢字中文的是é")]
    pieces = Pieces(path)
    assert [x.tolist() for x in pieces.encode(texts)] == SentencePieceProcessor(model_file=path).encode(texts)
    began = time.monotonic()
    assert pieces.encode(["abcdefghij" * 10_000])[0].size > 10_000
    assert time.monotonic() - began < 20
