import os
import zlib

import numpy as np
from texts import documents, invented_texts, odd_texts
from tokenizers import Tokenizer

from kernelcluster.llm.token_files import TOKENIZER_FILE, read_tokens, token_offsets, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
SPACED = ["a \n b", " a ", "\n\n a", "a\t b c", "it's  ", "é  è ", "a 　 b", "a \x85 b", "a\x1c b", "x\x01y z", " "]


def test_files_hold_the_tokenizer_s_ids_in_order(spark, tmp_path):
    texts = invented_texts(50) + odd_texts() + SPACED
    write_tokens(documents(spark, texts, extra=True).repartition(5), str(tmp_path / "ids"), PATH)
    tokenizer = Tokenizer.from_file(PATH)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    got = {r["doc_id"]: r for r in read_tokens(spark, str(tmp_path / "ids")).collect()}
    assert [list(got[i]["tokens"]) for i in range(len(texts))] == want
    start = 0
    for r, ids in zip(token_offsets(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), want):
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_an_empty_table_has_no_rows(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path / "ids"), PATH)
    assert token_offsets(spark, str(tmp_path / "ids")).count() == 0
