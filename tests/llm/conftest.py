"""Shared fixtures for the corpus operator tests."""

import pytest

from tripfunnel.llm import components, holders
from tripfunnel.llm.pieces import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the size limits so a few hundred rows span many blocks and shards, as at scale."""
    monkeypatch.setattr(holders, "BLOCK_KEYS", 2000)
    monkeypatch.setattr(holders, "SHARD_KEYS", 3000)
    monkeypatch.setattr(components, "BLOCK_LINKS", 50)
