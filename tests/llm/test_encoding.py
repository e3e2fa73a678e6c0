import hashlib
import zlib

import numpy as np
from tokenizers import Tokenizer

from fleetmart.llm.byte_pairs import default_vocabulary, encode_decode
from fleetmart.llm.token_files import open_shard, read_token_files, sequence, write_token_files
from tests.llm.rows import documents, texts


def expected_ids(rows):
    library = Tokenizer.from_file(default_vocabulary())
    return library, [library.encode(t or "", add_special_tokens=False).ids for t in rows]


def test_ids_and_texts_equal_the_library(spark):
    rows = texts(120) + ["x <|endoftext|>y", "aaaaaaaa aaaa", "don't  they'll   ok"]
    library, ids = expected_ids(rows)
    found = {r.doc_id: r for r in encode_decode(documents(spark, rows)).collect()}
    assert len(found) == len(rows) + 1
    for i, (text, own) in enumerate(zip(rows, ids)):
        assert found[i].token_ids == own and found[i].n_tokens == len(own)
        assert found[i].decoded == library.decode(own, skip_special_tokens=False) == (text or "")
        assert found[i].ids_sha256 == hashlib.sha256(np.array(own, "<u4").tobytes()).hexdigest()
    assert encode_decode(documents(spark, []).limit(0)).count() == 0


def test_files_hold_every_document_in_order(spark, tmp_path):
    rows = texts(90)
    _, ids = expected_ids(["a row without a key", *rows])
    folder = str(tmp_path / "tokens")
    shards = write_token_files(documents(spark, rows).repartition(3), folder, length=16).orderBy("shard").collect()
    found = {r.doc_id: r for r in read_token_files(spark, folder).collect()}
    start = 0
    for key, own in zip([None, *range(len(rows))], ids):
        whole = np.array([*own, 2], "<u4")
        assert found[key][1:] == (start, len(whole), zlib.crc32(whole))
        start += len(whole)
    first = open_shard(shards[0].path)
    tokens, mask = sequence(first, 0)
    flat = [i for own in ids for i in [*own, 2]]
    count = mask.true_count
    assert len(tokens) == 16 and tokens[:count].tolist() == flat[:count] and not tokens.flags.owndata


def test_no_documents_give_no_files(spark, tmp_path):
    write_token_files(documents(spark, []).limit(0), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
