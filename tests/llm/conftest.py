import pytest

from hashmark.llm import bpe, packing, pii, quality, secrets, toxicity
from hashmark.llm.queries import BYTE_RANKS, PACKING_TOKENIZER
from hashmark.runtime import literal_table
from tests.llm.corpus import TOKENIZERS, create_documents_df, junk, prose


@pytest.fixture(scope="session")
def codec():
    return bpe.ByteBpeTokenizer.from_file(TOKENIZERS / BYTE_RANKS)


@pytest.fixture(scope="session")
def cutter():
    return packing.DocumentChunker(
        TOKENIZERS / PACKING_TOKENIZER, capacity=64, by_word=True
    )


@pytest.fixture(scope="session")
def plain_corpus(spark):
    return create_documents_df(spark, map(prose, range(200)))


@pytest.fixture(scope="session")
def pii_model(plain_corpus):
    return pii.fit_pii_model(pii.with_pattern_spans(plain_corpus))


@pytest.fixture(scope="session")
def randomness_model(plain_corpus):
    return secrets.fit_randomness_model(secrets.generate_training_samples(plain_corpus))


@pytest.fixture(scope="session")
def quality_model(spark):
    corpus_df = create_documents_df(
        spark, [prose(seed) if seed % 4 else junk(seed) for seed in range(400)]
    )
    labels_df = literal_table(
        spark,
        [(seed, int(seed % 4 > 0)) for seed in range(400)],
        "doc_id bigint, quality int",
    )
    return quality.fit_quality_model(corpus_df, labels_df)


@pytest.fixture(scope="session")
def toxicity_model(spark):
    corpus_df = create_documents_df(
        spark, [prose(seed) + " you dolt" * (seed % 4 == 0) for seed in range(200)]
    )
    labels_df = literal_table(
        spark,
        [(seed, int(seed % 4 == 0)) for seed in range(200)],
        "doc_id bigint, toxic int",
    )
    return toxicity.fit_toxicity_model(corpus_df, labels_df)
