import math
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_document,
    make_numbered_documents,
    prose,
    write_corpus,
)
from tillworks.llm.pieces import DEFAULT_MODEL, load_model


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Write an edge-case corpus with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    languages, rng = list(SYLLABLES), random.Random(0)
    clean_docs = [
        make_document(i, prose(i, 40, languages[i % 3]), languages[i % 3])
        for i in range(45)
    ]
    docs = [
        *clean_docs,
        *clean_docs[:2],
        *make_numbered_documents(
            [*EDGE_CASE_TEXTS, prose(1, 40_000), "z" * 100_000, "on and on " * 9000],
            first=100,
        ),
        make_document(3, prose(77), None, None),
        make_document(None, prose(78)),
        make_document(None, None, None, None),
    ]
    labels = [
        *((doc_id, 1, 0) for doc_id in range(45)),
        *((doc_id, 0, None) for doc_id in range(100, 112)),
    ]
    labels += [(1, 1, 0), (112, None, 0), (None, 0, 0), (999, 0, 0)]
    vectors = [
        (vec_id, [rng.randint(-2, 2) / 50 for _ in range(3)])
        for vec_id in range(-20, 45)
    ]
    vectors += [
        *vectors[:3],
        (60, None),
        (80, [1.0, None, 0.0]),
        (100, [math.nan] * 3),
        (61, [0.0, 1.0, -math.inf]),
    ]
    vectors += [(None, [1.0] * 3)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=docs,
        labels=labels,
        embeddings=vectors,
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("none"))


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def model():
    return load_model()


@pytest.fixture(scope="session")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
