"""The HTTP client against a fake opener; no network is used."""

import io
import json
import urllib.error

from calltopics.operators.http_client import HttpChatClient


class FakeResponse(io.BytesIO):
    status = 200

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_posts_json_and_refreshes_headers():
    sent, tokens = [], iter(["t1", "t2"])

    def opener(req, timeout):
        sent.append((req.get_header("Authorization"), json.loads(req.data)))
        if len(sent) == 1:
            raise urllib.error.HTTPError(req.full_url, 401, "no", {}, io.BytesIO(b'{"error": "expired"}'))
        return FakeResponse(b'{"ok": true}')

    # Made-up token values for the test.
    client = HttpChatClient("http://model.invalid/chat", lambda: {"Authorization": next(tokens)}, opener=opener)
    assert client.send({"seed": 42, "_context": {"private": 1}}) == (401, '{"error": "expired"}')
    client.refresh()
    assert client.send({"seed": 43}) == (200, '{"ok": true}')
    assert [s[0] for s in sent] == ["t1", "t2"] and sent[1][1] == {"seed": 43}
    assert sent[0][1] == {"seed": 42}
