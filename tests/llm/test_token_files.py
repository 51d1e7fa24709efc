import io
from array import array

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strewnfield.llm.token_files import TokenFile, TokenFileWriter, read_token_files, write_token_files


def test_documents_come_back_in_id_order(odd_documents, odd_rows, no_documents, tokenizer_path, scratch_dir):
    files = write_token_files(odd_documents, tokenizer_path, 0, f"file:{scratch_dir}")
    rows = sorted(read_token_files(files).collect(), key=lambda row: row.start)
    encode = Tokenizer.from_file(tokenizer_path).encode
    wanted = sorted(((-1 if i is None else i, [*encode(text or "").ids, 0]) for i, text, *_ in odd_rows), key=lambda row: row[0])
    assert [(-1 if row.doc_id is None else row.doc_id, array("I", row.ids).tolist()) for row in rows] == wanted
    assert [row.start for row in rows] == [sum(len(ids) for _, ids in wanted[:i]) for i in range(len(wanted))]
    assert sorted(row.doc_id for row in read_token_files(files, [7, 2, 99]).collect()) == [2, 7]
    assert read_token_files(write_token_files(no_documents, tokenizer_path, 0, f"file:{scratch_dir}")).count() == 0


def test_a_damaged_frame_is_noticed_and_the_others_can_be_read():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, 4)
    for doc_id in range(3):
        writer.add(doc_id, np.arange(100 * doc_id, 100 * doc_id + 50))
    writer.close()
    content = bytearray(stream.getvalue())
    entries = TokenFile(pa.PythonFile(io.BytesIO(content), "r")).entries
    content[entries["compressed"][0] + 20] ^= 255
    file = TokenFile(pa.PythonFile(io.BytesIO(content), "r"))
    assert array("I", next(file.read(file.positions([2])))[2]).tolist() == list(range(200, 250))
    with pytest.raises(Exception):
        list(file.read(file.positions([1])))
