from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from clearslate.llm.packing import TOKENIZER, cut_sequences, hilbert_keys, pack_documents
from clearslate.llm.word_encoding import tokenizer_path


def test_hilbert_keys_step_to_a_neighbouring_cell():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.indices((1 << bits,) * dimensions).reshape(dimensions, -1).T
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        along = cells[np.argsort(keys)]
        assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_last_sequences_are_powers_of_two():
    documents = [(1, bytes(4 * 13)), (2, bytes(4)), (3, bytes(4 * 9))]
    lengths = defaultdict(int)
    for _, _, length, _, sequence, offset, ids in cut_sequences(iter(documents), 8, 100):
        assert offset == lengths[sequence] and len(ids) == 4 * length
        lengths[sequence] += length
    assert lengths == {100: 8, 101: 8, 102: 4, 103: 2, 104: 1}


def check_packed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    pieces = pack_documents(docs, **options).collect()
    library = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    library.encode_special_tokens = True
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length
        documents[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
    for doc_id, text, _ in rows:
        parts = sorted(documents.pop(doc_id), key=lambda piece: piece.start)
        ids = np.frombuffer(b"".join(piece.ids for piece in parts), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert {piece.doc_tokens for piece in parts} == {len(ids)}
    assert not documents
    for parts in sequences.values():
        end = 0
        for piece in sorted(parts, key=lambda piece: piece.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 1024 and end & (end - 1) == 0


def test_every_token_lies_in_one_piece(spark):
    texts = ["alpha beta gamma", None, "", "the same text", "the same text", "word, " * 5000, "été\n\n fin \t."]
    check_packed(spark, [(i, text, "x") for i, text in enumerate(texts)])


def test_no_documents(spark):
    check_packed(spark, [])
