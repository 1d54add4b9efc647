from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings

from candor.llm.jobs import PIECE_MODEL
from candor.llm.sentence_pieces import SentencePieceModel
from tests.datasets import require_env_folder

# Generate deterministic examples, and disable timing checks because a busy JVM can slow tests down.
settings.register_profile(
    "corpus",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def sample_texts(medium_dir) -> dict[int, str]:
    table = pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return require_env_folder("TOKENIZER_DIR")


@pytest.fixture(scope="session")
def piece_model(tokenizer_dir) -> SentencePieceModel:
    return SentencePieceModel.load(tokenizer_dir / PIECE_MODEL)
