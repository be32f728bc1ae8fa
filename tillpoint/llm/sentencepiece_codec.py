"""SentencePiece encoding and decoding on the backend of the tokenizers library.

The model file is parsed and its parts rebuilt: normaliser, blank marker, pieces
with their scores (unigram models) or merges ordered by score (BPE models), and
byte fallback. A batch of texts is then encoded on several threads. `verify_parity`
compares the result with the sentencepiece library itself.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

BLANK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
WORD = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
REMEMBERED = 150_000
TEXTS_AT_ONCE = 100


def _merges(pieces: dict[str, float], ids: dict[str, int]) -> list[tuple[str, str]]:
    """Every way to build a piece from two others, best piece first."""
    found = [
        (-score, ids[piece[:k]], ids[piece[k:]], piece[:k], piece[k:])
        for piece, score in pieces.items()
        for k in range(1, len(piece))
        if piece[:k] in pieces and piece[k:] in pieces
    ]
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model: bytes) -> Tokenizer:
    """The tokenizer that a serialised SentencePiece model describes."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules, kind = proto.normalizer_spec, proto.trainer_spec.model_type
    if kind not in (UNIGRAM, BPE) or proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("only unigram and BPE models with a leading blank marker are supported")
    ids = {p.piece: i for i, p in enumerate(proto.pieces)}
    fallback = any(p.type == BYTE for p in proto.pieces)
    if kind == UNIGRAM:
        scored = [(p.piece, p.score) for p in proto.pieces]
        unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        tokenizer = Tokenizer(models.Unigram(scored, unk_id=unknown, byte_fallback=fallback))
    else:
        normal = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        unknown = next(p.piece for p in proto.pieces if p.type == UNKNOWN)
        tokenizer = Tokenizer(
            models.BPE(ids, _merges(normal, ids), unk_token=unknown, fuse_unk=True, byte_fallback=fallback)
        )
        if all(re.fullmatch(f"{BLANK}*[^{BLANK}]*", piece) for piece in normal):
            # No piece reaches past the end of a word, so words can be encoded one by one.
            tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(WORD.pattern), "isolated")
    steps: list = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(BLANK)] if rules.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", BLANK)])
    own = [p.piece for p in proto.pieces if p.type == USER_DEFINED]
    tokenizer.add_tokens([AddedToken(piece, normalized=False) for piece in own])
    return tokenizer


class Codec:
    """Encodes and decodes batches of texts with one serialised model.

    Where no piece of the model spans two words and its normaliser only marks
    blanks, each distinct word is encoded once, in batches on several threads, and
    looked up from then on. Up to ``remembered`` words are kept, then it starts
    afresh; the ids do not depend on it."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.tokenizer = build_tokenizer(model)
        self.prefix = BLANK * rules.add_dummy_prefix
        self.by_word = self.tokenizer.pre_tokenizer is not None and not (
            rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or any(p.type == USER_DEFINED for p in proto.pieces)
        )
        self.word_tokenizer = build_tokenizer(model)
        self.word_tokenizer.normalizer = normalizers.Sequence([])
        self.piece_bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(BLANK, " ").encode()
            for p in proto.pieces
        ]
        self.remembered = remembered
        self.ids: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not self.by_word:
            return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if len(self.ids) > self.remembered:
            self.ids.clear()
        words = [WORD.findall(self.prefix + t.replace(" ", BLANK)) if t else [] for t in texts]
        unseen = [w for w in set(chain.from_iterable(words)) if w not in self.ids]
        encoded = self.word_tokenizer.encode_batch_fast(unseen, add_special_tokens=False)
        self.ids.update((w, e.ids) for w, e in zip(unseen, encoded, strict=True))
        return [list(chain.from_iterable(map(self.ids.__getitem__, w))) for w in words]

    def decode(self, ids: list[int]) -> str:
        """Broken byte sequences come back as U+FFFD."""
        data = b"".join(map(self.piece_bytes.__getitem__, ids))
        return data.removeprefix(b" " * len(self.prefix)).decode(errors="replace")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    """One codec for each Python worker, so its later tasks know the words too."""
    return Codec(model)


def _encode(model: bytes, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The id lists of a batch and whether each decodes to its text. Only a few texts
    at a time are held as Python lists, which take many times the room."""
    codec, plain = _codec(model), texts.fill_null("").to_pylist()
    lengths, flat, restored = [0], [np.empty(0, np.int32)], []
    for start in range(0, len(plain), TEXTS_AT_ONCE):
        part = plain[start : start + TEXTS_AT_ONCE]
        ids = codec.encode(part)
        lengths += map(len, ids)
        flat.append(np.fromiter(chain.from_iterable(ids), np.int32))
        restored += [codec.decode(x) == text for x, text in zip(ids, part, strict=True)]
    null = texts.is_null().to_numpy(zero_copy_only=False)
    # A null offset marks a null list.
    offsets = pa.array(np.cumsum(lengths, dtype=np.int32), mask=np.append(null, False))
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(flat))), pa.array(restored, pa.bool_(), mask=null)


def _decode(model: bytes, ids: pa.Array) -> pa.Array:
    decode = _codec(model).decode
    return pa.array([None if x is None else decode(x) for x in ids.to_pylist()], pa.string())


def encode(text: Column | str, model_file: str) -> Column:
    """The piece ids of each whole text, as array<int>: null for a null text, empty
    for an empty one. The model file is read on the driver and sent with the tasks."""
    model = Path(model_file).read_bytes()
    return arrow_udf(lambda texts: _encode(model, texts)[0], "array<int>")(text)


def decode(ids: Column | str, model_file: str) -> Column:
    """The text that piece ids stand for; null for null. Encoding and decoding gives
    back the text, unless the model's normaliser changes it or it holds the blank
    marker U+2581 itself, which comes back as a blank."""
    model = Path(model_file).read_bytes()
    return arrow_udf(lambda lists: _decode(model, lists), "string")(ids)


def encode_and_check(text: Column | str, model_file: str) -> Column:
    """A struct of ``ids`` and ``restored``: whether decoding them gives the text
    back exactly. Both are null for a null text."""
    model = Path(model_file).read_bytes()

    def run(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(_encode(model, texts), ["ids", "restored"])

    return arrow_udf(run, "ids array<int>, restored boolean")(text)


def verify_parity(texts: list[str], model_file: str) -> list[str]:
    """The texts that the sentencepiece library encodes differently."""
    expected = SentencePieceProcessor(model_file=model_file).encode(texts)
    found = _codec(Path(model_file).read_bytes()).encode(texts)
    return [text for text, ids, wanted in zip(texts, found, expected, strict=True) if ids != wanted]
