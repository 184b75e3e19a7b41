import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import documents, random_text, read_table_rows
from tillwright.errors import CheckFailed
from tillwright.llm import queries, tokenizing
from tillwright.llm.token_counts import count_tokens
from tillwright.llm.token_files import (
    BatchLayout,
    SequenceFile,
    read_documents,
    write_sequences,
)
from tillwright.llm.tokenizing import DocumentEncoder, TextEncoder


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / queries.TOKENIZER_FILENAME)


def reference_token_ids(tokenizer_file, texts):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(
    tokenizer_dir, monkeypatch, name, is_wordwise
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    parts = [
        "Word",
        "it",
        "'s",
        "'",
        "É",
        "ß",
        "ÿ",
        "Þ",
        "×",
        "J",
        "̌",
        "İ",
        "Σ",
        "語",
        "😀",
        "12",
        ".",
        ",",
        '"',
        "\0",
    ]
    parts += [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "x" * 60,
    ]
    rng = random.Random(0)
    encoder = TextEncoder((tokenizer_dir / name).read_text(), False, np.dtype("<u2"))
    assert encoder.is_wordwise == is_wordwise
    for batch_size in (2000, 2000, 1):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(20) if batch_size > 1 else 0))
            for _ in range(batch_size)
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
        assert actual == reference_token_ids(str(tokenizer_dir / name), texts)


def test_corpus_round_trip_matches_reference_tokenizer(spark, corpus, tokenizer_file):
    rows = sorted(read_table_rows(corpus, "documents"), key=lambda row: row["doc_id"])
    encoded = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids(tokenizer_file, [row["text"] for row in rows])
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, encoded)
    ]
    assert (
        sorted(map(tuple, queries.token_sequences(spark, corpus).collect())) == expected
    )


def test_edge_case_rows_round_trip_and_sequences_support_random_access(
    spark, tmp_path, tokenizer_file
):
    texts = [
        None,
        "",
        'say "." twice',
        "again",
        "again",
        "also",
        random_text(0, 20_000),
        "last",
        "nameless",
    ]
    docs_df = documents(spark, texts, ids=[-5, 0, 1, 2, 2, 2, 3, 2**62, None])
    output_dir = str(tmp_path / "token files")
    encoder = DocumentEncoder(spark, tokenizer_file, end_id=1)
    layout = BatchLayout(16, 4, pad_id=7)
    shard_index = (
        write_sequences(docs_df, output_dir, encoder, layout, shards=3)
        .orderBy("shard")
        .collect()
    )
    expected = [[*ids, 1] for ids in reference_token_ids(tokenizer_file, texts[:-1])]

    # Simulate a partial file left behind by a failed task.
    (tmp_path / "token files" / "part-000000-lost.arrow").write_bytes(b"cut off")
    actual = read_documents(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [-5, 0, 1, 2, 2, 2, 3, 2**62]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected

    token_stream = [token for ids in expected for token in ids]
    for shard in shard_index:
        sequences = SequenceFile(f"{output_dir}/{shard.file}")
        assert len(sequences) == shard.n_sequences
        for seq_index in {0, len(sequences) // 2, len(sequences) - 1}:
            allocated_bytes = pa.total_allocated_bytes()
            sequence = sequences[seq_index]
            assert pa.total_allocated_bytes() == allocated_bytes
            ids = token_stream[shard.start : shard.start + shard.n_tokens][
                16 * seq_index : 16 * seq_index + 16
            ]
            assert sequence["input_ids"].to_pylist() == ids + [7] * (16 - len(ids))
            assert sequence["attention_mask"].to_pylist() == [
                position < len(ids) for position in range(16)
            ]
    with pytest.raises(FileExistsError):
        write_sequences(docs_df, output_dir, encoder)


def test_end_id_can_appear_inside_text_or_exceed_16_bits(
    spark, tmp_path, tokenizer_file
):
    (word_id,) = reference_token_ids(tokenizer_file, ["word"])[0]
    for end_id in (word_id, 70_000):
        output_dir = str(tmp_path / str(end_id))
        write_sequences(
            documents(spark, ["word word"]),
            output_dir,
            DocumentEncoder(spark, tokenizer_file, end_id),
        )
        (row,) = read_documents(spark, output_dir).collect()
        assert np.frombuffer(row.ids, "<u4").tolist() == [word_id, word_id, end_id]


def test_empty_input_returns_no_sequences(spark):
    assert queries.round_trip_tokens(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u4", 7), ("<u2", 10_000)]
)
def test_counts_tokens_across_blocks_and_files(spark, tmp_path, dtype, block_tokens):
    random_ids = np.random.default_rng(0).integers(5, 12, 200).tolist()
    file_contents = [
        [9, 9, 1, 2, 9],
        [],
        [1] * 100 + [9] + [0x0900, 0],
        [3],
        random_ids,
        [9],
    ]
    expected, file_offset = [], 0
    for file_index, ids in enumerate(file_contents):
        np.array(ids, dtype).tofile(tmp_path / f"part {file_index}.bin")
        doc_ends = sorted(
            {position + 1 for position, token in enumerate(ids) if token == 9}
            | {len(ids)} - {0}
        )
        for start, end in zip([0, *doc_ends], doc_ends):
            expected.append(
                (len(expected) + 1, file_offset + start, end - start, ids[end - 1] == 9)
            )
        file_offset += len(ids)
    counts_df = count_tokens(spark, str(tmp_path), 9, dtype, block_tokens).drop("file")
    assert sorted(map(tuple, counts_df.collect())) == expected


def test_count_tokens_handles_empty_directory_and_rejects_truncated_file(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), 9).collect() == []
    (tmp_path / "cut.bin").write_bytes(b"\1\0\2")
    with pytest.raises(CheckFailed, match="cut.bin"):
        count_tokens(spark, str(tmp_path), 9)
