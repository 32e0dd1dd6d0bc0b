"""Token files against the tokenizers library itself.  All texts are made up by the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import token_files

DOCS = "doc_id long, text string, start long, ids string"
ODD = [None, "", "  two  spaces ", "a\n b\t c\x85 d e 　 f", "I'll  say 'tis 12 345", "<|endoftext|> here", "\x1c x \x1f y", "日本 語 \U0001f600 é", "x" * 9000, " lead", "a  b  c "]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE)


def test_files_hold_every_text_in_order(spark, tmp_path, tokenizer_file):
    draw = random.Random(1)
    signs = ["the", "house", " ", "\n", "  ", "'s", "12", "é", "!", " ", "x" * 40]
    texts = [*ODD, *("".join(draw.choice(signs) + draw.choice(["", " "]) for _ in range(draw.randint(0, 300))) for _ in range(120))]
    rows = [(1000 - 7 * i, text, 5, "x") for i, text in enumerate(texts)]
    path = str(tmp_path / "files")
    token_files.write_token_files(spark.createDataFrame(rows, DOCS).repartition(5), path, tokenizer_file, length=64)

    library = Tokenizer.from_file(tokenizer_file)
    library.encode_special_tokens = True
    want, start = {}, 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        want[doc_id] = (start, [*library.encode(text or "", add_special_tokens=False).ids, 2])
        start += len(want[doc_id][1])
    got = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_files.read_token_files(spark, path).collect()}
    assert got == want

    # The same ids, read sequence by sequence.
    stream = []
    for part in token_files.file_parts(path):
        file = token_files.SequenceFile(f"{path}/{part.name}")
        assert part.start == len(stream)
        for n in range(sum(len(b) for b in file.batches())):
            tokens, mask = file[n]
            assert len(tokens) == len(mask) == 64 and not tokens.flags.owndata
            stream += tokens[np.array(mask)].tolist()
    assert stream == [i for _, ids in want.values() for i in ids]


def test_repeated_rows_null_ids_and_an_empty_table(spark, tmp_path, tokenizer_file):
    rows = spark.createDataFrame([(1, "one", 1, ""), (1, "one", 1, ""), (None, "none", 1, ""), (1, "two", 1, "")], DOCS)
    token_files.write_token_files(rows, str(tmp_path / "a"), tokenizer_file)
    got = sorted((r["start"], r["doc_id"]) for r in token_files.read_token_files(spark, str(tmp_path / "a")).collect())
    assert [d for _, d in got] == [None, 1, 1, 1]
    token_files.write_token_files(rows.limit(0), f"file://{tmp_path}/b", tokenizer_file)
    assert token_files.read_token_files(spark, f"file://{tmp_path}/b").count() == 0
