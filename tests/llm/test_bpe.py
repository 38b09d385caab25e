import json
import struct

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_DOCS, digest, documents, get_executed_plan
from wicketlake.llm import bpe, queries

FRAGMENTS = [" ", "  ", "\n", " ", " ", "'s", "'", "a", "aa", "the", "É", "é", "Σ"]
FRAGMENTS += [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "</w>",
    "12",
    "!",
    "..",
    "😀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    path = str(tokenizer_dir / request.param)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(path)


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]

    ids = tokenizer.encode(pa.array(["skipped", *texts])[1:])

    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(both):
    tokenizer, reference = both
    ids = pa.array([[64, 999_999, 127], None, [], [None, -1]], pa.list_(pa.int32()))

    decoded = tokenizer.decode(ids)

    assert decoded.to_pylist() == [reference.decode([64, 127]), "", "", ""]


def test_digests_match_reference_tokenizer(spark, corpus_dir, corpus, tokenizer_dir):
    reference = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / queries.VOCABULARY_FILE)
    )
    encodings = reference.encode_batch(
        [text or "" for _, text in corpus], add_special_tokens=False
    )
    expected = [
        (
            doc_id,
            len(encoding.ids),
            digest(struct.pack(f"<{len(encoding.ids)}I", *encoding.ids)),
            digest(reference.decode(encoding.ids, skip_special_tokens=False)),
        )
        for (doc_id, _), encoding in zip(corpus, encodings)
    ]

    result = queries.bpe_round_trip(spark, corpus_dir)

    assert_same_rows(result, expected)
    assert get_executed_plan(result).count(
        "apply("
    ) == 1 and "Exchange" not in get_executed_plan(result)


def test_byte_level_round_trip_is_lossless(spark, tokenizer_dir):
    tokenizer = bpe.Tokenizer(tokenizer_dir / "byte_bpe_50k.json")

    result = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_DOCS), tokenizer), tokenizer
    )

    assert_same_rows(
        result.select("doc_id", "decoded"),
        [(n, text or "") for n, text in EDGE_CASE_DOCS],
    )


def test_rejects_unsupported_tokenizer_config(tokenizer_dir, tmp_path):
    config = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))

    with pytest.raises(ValueError, match="split at spaces"):
        bpe.Tokenizer(tmp_path / "unsplit.json")
