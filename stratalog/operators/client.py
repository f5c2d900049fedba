"""A client for a language model served over HTTP.

It speaks the common ``/api/generate`` protocol: a JSON request with the model's
name and a prompt, answered by a JSON object whose ``response`` is the text.
"""

from __future__ import annotations

import http.client
import json
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

PROMPT = (
    "Extract the fields of this log line. Answer with one JSON object and nothing else. Its keys are "
    '"timestamp", "level", "service" and "message"; use null for what the line does not say.\n\nLog line:\n'
)
# Answers of a server that may go better a little later.
_PASSING = frozenset({408, 425, 429, 500, 502, 503, 504})


def post_json(url: str, body: dict, timeout: float) -> dict:
    """Send a JSON object and read the one that comes back."""
    request = urllib.request.Request(url, json.dumps(body).encode(), {"Content-Type": "application/json"})
    with urllib.request.urlopen(request, timeout=timeout) as answer:
        return json.load(answer)


@dataclass
class HttpModelClient:
    """Asks a model about each text, and again after a pause when a call fails.

    A text whose calls all fail, or that the server rejects, has no reply (None).
    Pauses double from ``pause`` seconds on and vary at random, so that many tasks
    don't ask again at the same moment. ``post`` and ``sleep`` can be replaced.
    """

    model: str = "gemma"
    base_url: str = "http://localhost:11434"
    attempts: int = 4
    pause: float = 1.0
    timeout: float = 120.0
    max_tokens: int = 500
    prompt: str = PROMPT
    post: Callable[[str, dict, float], dict] = post_json
    sleep: Callable[[float], None] = time.sleep

    def complete(self, texts: list[str]) -> list[str | None]:
        return [self._ask(text) for text in texts]

    def _ask(self, text: str) -> str | None:
        body = {
            "model": self.model, "prompt": self.prompt + text, "stream": False,
            "options": {"temperature": 0, "num_predict": self.max_tokens},
        }
        for attempt in range(self.attempts):
            if attempt:
                self.sleep(self.pause * 2 ** (attempt - 1) * random.uniform(0.5, 1.5))
            try:
                reply = self.post(f"{self.base_url.rstrip('/')}/api/generate", body, self.timeout).get("response")
            except urllib.error.HTTPError as error:
                if error.code not in _PASSING:
                    return None
            except (OSError, ValueError, http.client.HTTPException):
                continue
            else:
                return reply if isinstance(reply, str) else None
        return None
