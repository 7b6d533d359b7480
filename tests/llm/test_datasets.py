import random

import numpy as np
from tokenizers import Tokenizer

from platewise.llm.__main__ import main
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    records,
)


def run(spark, job, texts, folder):
    documents(spark, texts).write.parquet(str(folder / "documents.parquet"))
    main([job, str(folder), str(folder / "result")])
    return spark.read.parquet(str(folder / "result"))


def test_cleaning_deduplicates_redacts_and_filters_documents(spark, tmp_path):
    rng = random.Random(0)
    original, shared_passage, first, second, third = (
        generate_text(rng, 150) for _ in range(5)
    )
    # The password is a fake test value.
    texts = [
        original,
        original,
        apply_random_edits(rng, original, 1),
        f"{first} password=x7Kq92mZp4Lw8Rt1",
    ]
    texts += [
        f"{second}1{shared_passage}",
        f"{shared_passage}2{third}",
        shared_passage,
        "too short",
        None,
    ]
    assert collect_by_id(run(spark, "cleaned_documents", texts, tmp_path), "text") == {
        0: (original,),
        3: (f"{first} password=[REDACTED]",),
        4: (f"{second}1",),
        5: (f"2{third}",),
    }


def test_sequences_decode_to_original_documents(spark, vocabularies, tmp_path):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(0, 300)) for _ in range(30)]
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    decoded = {}
    for row in records(run(spark, "training_sequences", texts, tmp_path)):
        token_ids = np.frombuffer(row["token_ids"], "<u4")
        assert len(token_ids) <= 2048
        chunks = np.split(token_ids, np.cumsum(row["lengths"])[:-1])
        for doc_id, chunk in zip(row["doc_ids"], chunks, strict=True):
            decoded[doc_id] = tokenizer.decode(chunk[:-1].tolist())
    assert decoded == dict(enumerate(texts))
