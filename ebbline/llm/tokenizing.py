"""Encode texts with a ``tokenizers`` model, asking it about each distinct word only once.

A byte-level BPE tokenizer first splits a text by a pattern and never merges across those splits. Any
piece between two of them therefore always has the same ids, and a corpus repeats few pieces very
often. Other kinds of tokenizer are given whole texts.
"""

import json
import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from ebbline.llm.batches import (
    sizes_to_offsets,
    split_bytes,
    flatten_bytes,
    concat_ranges,
)

_REMEMBERED_BYTES = 32 << 20
_PIECES_PER_CALL = 512
# In UTF-8, every white space character beyond ASCII has one of these as its last byte but one.
_UNICODE_SPACE_BYTES = b"\xc2\x80\x81\x9a\xa0"
_NEVER, _ALWAYS, _UNLESS_WIDE_SPACE = range(3)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON. If it is plain byte-level BPE, also where it is sure to split, and each id's bytes."""

    definition: str
    splits: np.ndarray | None = None
    token_bytes: np.ndarray | None = None

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a file that ``Tokenizer.from_file`` would take."""
        definition = Path(path).read_text(encoding="utf-8")
        parsed = json.loads(definition)
        if not _is_plain_byte_bpe(parsed):
            return cls(definition)
        added = {
            token["id"]: token["content"].encode() for token in parsed["added_tokens"]
        }
        splits = np.full((256, 256), _NEVER, np.uint8)
        splits[0x21:0x7F, list(b" \t\n")] = _ALWAYS
        splits[0x80:, list(b" \t\n")] = _UNLESS_WIDE_SPACE
        splits[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = _ALWAYS
        for content in added.values():
            splits[list(content[:-1]), list(content[1:])] = _NEVER
        tokens = {
            number: token for token, number in parsed["model"]["vocab"].items()
        } | added
        return cls(
            definition,
            splits.ravel(),
            np.array([len(tokens.get(n, "")) for n in range(max(tokens) + 1)]),
        )

    def sure_splits(self, data: np.ndarray) -> np.ndarray:
        """For each offset in some UTF-8 bytes, whether the tokenizer splits there whatever surrounds them."""
        found = np.zeros(len(data) + 1, np.uint8)
        found[1:-1] = self.splits[data[:-1].astype(np.uint16) << 8 | data[1:]]
        doubtful = np.flatnonzero(found == _UNLESS_WIDE_SPACE)
        found[doubtful] = ~np.isin(data[doubtful - 2], list(_UNICODE_SPACE_BYTES))
        return found.view(bool)


def _is_plain_byte_bpe(parsed: dict) -> bool:
    splitter = parsed["pre_tokenizer"] or {}
    model = parsed["model"]
    return (
        (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not (splitter["add_prefix_space"] or parsed["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in parsed["added_tokens"]
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or padded.

    With ``literal_specials``, the strings of special tokens are ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary, literal_specials: bool = False):
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = literal_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # The library never frees a model's own cache of words, so a worker would grow with every task.
            self._tokenizer.model._resize_cache(0)
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                self._tokenizer.encode_batch_fast(
                    [text.decode()], add_special_tokens=False
                )[0].ids,
                np.uint32,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate([self._ids[:0], *ids]), sizes_to_offsets(
            [len(some) for some in ids]
        )

    def _remember(self, pieces: pa.Array) -> None:
        """Encode new pieces, many to a call where the tokenizer will split them apart again."""
        data, bounds = flatten_bytes(pieces)
        starts_call = ~self._vocabulary.sure_splits(data)[bounds]
        starts_call[::_PIECES_PER_CALL] = True
        ids, _ = self._ask(split_bytes(data, bounds[starts_call]))
        ends = np.searchsorted(
            sizes_to_offsets(self._vocabulary.token_bytes[ids]), bounds[1:]
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, pieces]
        ), np.concatenate([self._ids, ids])

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Where these distinct pieces are remembered, once the new ones are too."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _REMEMBERED_BYTES
        ):
            self._forget()
        asked = pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        places = np.full(len(pieces), -1)
        places[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        new = np.flatnonzero(places < 0)
        places[new] = len(self._pieces) + np.arange(len(new))
        self._remember(pieces.take(new))
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of valid UTF-8 texts end to end, and the offsets at which each text's ids start and end."""
        if self._vocabulary.splits is None:
            return self._ask(texts)
        data, text_bounds = flatten_bytes(texts)
        is_cut = self._vocabulary.sure_splits(data)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        pieces = split_bytes(data, cuts).dictionary_encode()
        places = self._look_up(pieces.dictionary)
        index = pieces.indices.to_numpy()
        starts = self._bounds[places]
        sizes = (self._bounds[places + 1] - starts)[index]
        return (
            self._ids[concat_ranges(starts[index], sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(cuts, text_bounds)],
        )
