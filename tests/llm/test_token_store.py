import os
import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbline.llm import token_store, tokenizing
from ebbline.llm.token_file import DOCUMENT_DTYPE, TokenFile, write_tokens
from ebbline.llm.tokenizing import Encoder, Vocabulary
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.'|<1aé😀\x00\x1c\x85\xa0 ᠎  　",
    "  ",
    "\n\n",
    "'s",
    "ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(
    scope="module", params=[(BYTE_BPE, False), (BYTE_BPE, True), (WORD_BPE, False)]
)
def encoders(request):
    path, literal_specials = request.param
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = literal_specials
    return Encoder(Vocabulary.load(path), literal_specials), tokenizer


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
        token_ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == expected


class CountingReader:
    def __init__(self, data):
        self.data, self.bytes_read = data, 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.data[offset : offset + size]


@pytest.mark.parametrize("distinct", [1, 255, 256, 257, 65_536, 70_000])
def test_random_access_reads_few_bytes_per_token(distinct):
    rng = np.random.default_rng(distinct)
    token_ids = rng.permutation(
        np.append(np.arange(distinct), rng.zipf(1.3, 512 * 200 - distinct) % distinct)
    )
    token_ids = 3 * token_ids.astype(np.uint32)
    stream = pa.BufferOutputStream()
    write_tokens(
        stream,
        np.array([(7, len(token_ids), False)], DOCUMENT_DTYPE),
        np.array_split(token_ids, 3),
    )
    reader = CountingReader(stream.getvalue().to_pybytes())
    token_file = TokenFile(reader)
    assert np.array_equal(token_file.read(0, len(token_ids)), token_ids) and not len(
        token_file.read(len(token_ids), 0)
    )
    for position in [
        0,
        511,
        512,
        len(token_ids) - 1,
        int(token_ids.argmax()),
        *rng.integers(len(token_ids), size=300).tolist(),
    ]:
        reader.bytes_read = 0
        assert (
            token_file.read(position)[0] == token_ids[position]
            and reader.bytes_read < 150
        )
    with pytest.raises(IndexError):
        token_file.read(len(token_ids))


def test_store_round_trips_documents_in_order(session, tmp_path):
    rng = random.Random(1)
    store_dir = str(tmp_path / "two words")
    texts = [
        *edge_case_texts(),
        *[generate_text(rng, rng.randint(1, 90), "dd") for _ in range(200)],
        "a <|endoftext|>!",
    ]
    rows = [
        *zip(range(-50, 2**40, 2**31), texts),
        *[(2**62, "repeated")] * 80,
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        frame(session, DOCUMENT_SCHEMA, rng.sample(rows, len(rows)))
    )
    token_store.write_store(
        docs_df,
        store_dir,
        token_store.EncodingConfig(BYTE_BPE, end_id=50_256, file_tokens=2000),
    )

    tokenizer = Tokenizer.from_file(BYTE_BPE)
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 50_256]
        for _, text in rows
    ]
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
            token_ids,
        )
        for (doc_id, _), start, token_ids in zip(
            rows, accumulate(map(len, encoded), initial=0), encoded
        )
    ]
    assert (
        list(
            map(
                tuple,
                token_store.read_documents(session, store_dir)
                .orderBy("start")
                .collect(),
            )
        )
        == expected
    )

    all_tokens = [token for token_ids in encoded for token in token_ids]
    valid_positions = [
        0,
        len(all_tokens) - 1,
        *(row[1] for row in expected),
        *rng.sample(range(len(all_tokens)), 200),
    ]
    positions_df = frame(
        session,
        "position bigint",
        [(position,) for position in [*valid_positions, -1, len(all_tokens), None]],
    )
    assert dict(token_store.read_tokens_at(positions_df, store_dir).collect()) == {
        position: all_tokens[position] for position in valid_positions
    }
    with pytest.raises(FileExistsError):
        token_store.write_store(
            docs_df, store_dir, token_store.EncodingConfig(BYTE_BPE, end_id=0)
        )
