"""The model client and its journal, with made-up replies and failures."""

import os
import urllib.error
import uuid

import pytest

from stratalog.operators.client import HttpModelClient


class Mortal:
    """Answers texts, leaves a file for each, and dies once ``life`` are there."""

    def __init__(self, folder, life):
        self.folder, self.life = folder, life

    def complete(self, texts):
        out = []
        for t in texts:
            if len(os.listdir(self.folder)) >= self.life:
                raise RuntimeError("the model is gone")
            open(os.path.join(self.folder, uuid.uuid4().hex), "w").close()
            out.append(None if t.startswith("mute") else '{"level": "info", "message": "' + t + '"}')
        return out


def test_client_asks_again_after_passing_failures():
    answers = [urllib.error.HTTPError("u", 503, "busy", None, None), OSError("reset"), {"response": "yes"}, urllib.error.HTTPError("u", 400, "bad", None, None), {"other": 1}]
    sent, pauses = [], []

    def post(url, body, timeout):
        sent.append((url, body["model"], body["prompt"][-3:], body["options"]["temperature"]))
        answer = answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer

    client = HttpModelClient("m", "http://host:1/", post=post, sleep=pauses.append)
    assert client.complete(["abc", "def", "ghi"]) == ["yes", None, None]
    assert sent == [("http://host:1/api/generate", "m", t, 0) for t in ("abc", "abc", "abc", "def", "ghi")]
    assert len(pauses) == 2 and 0.5 <= pauses[0] <= 1.5 and 1 <= pauses[1] <= 3
    answers += [OSError("down")] * 4
    assert client.complete(["x"]) == [None] and not answers
