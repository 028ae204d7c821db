import pytest

from assayline.llm import blocks


@pytest.fixture
def early_relays(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the threshold so that cells are routed through relays with more than five blocks."""
    monkeypatch.setattr(blocks, "_DIRECT_GROUPS", 5)
