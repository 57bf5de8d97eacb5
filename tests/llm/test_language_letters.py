"""Texts without a letter have no language, whatever other signs they hold."""

import numpy as np

from recsift.llm import language_id


def test_only_letters_count(monkeypatch):
    seen = []
    monkeypatch.setattr(language_id, "windows", lambda data: seen.append(data) or np.zeros((1, language_id.WINDOW), np.uint8))
    network = type("Network", (), {"languages": []})()  # knows no language, so nothing is scored
    assert language_id.predict(["½ ²", "③", "", "12 _"], network, []) == [(language_id.UNKNOWN, 0.0)] * 4
    network.languages = ["en"]
    assert language_id.predict(["½ ²", "③", "", "12 _"], network, []) == [(language_id.UNKNOWN, 0.0)] * 4
    assert seen == []
