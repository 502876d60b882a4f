"""Stand-in clients for the Redis and Elasticsearch deliveries, made up for
the tests: they record every call as a JSON line in a folder instead of
talking to a server."""

import json
import os
import uuid


class _Recorder:
    def __init__(self, folder: str):
        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.handle = open(self.path, "w", encoding="utf-8")

    def record(self, call: str, *args) -> None:
        self.handle.write(json.dumps([call, *args], ensure_ascii=False) + "\n")

    def close(self) -> None:
        self.handle.close()


class RecordingRedis(_Recorder):
    def pipeline(self, transaction=True):
        return _Pipeline(self)


class _Pipeline:
    def __init__(self, client):
        self.client = client
        self.queued = []

    def hset(self, name, field, value):
        self.queued.append((name, field, value))

    def execute(self):
        for name, field, value in self.queued:
            self.client.record("hset", name, field, value)
        self.queued = []


class RecordingElasticsearch(_Recorder):
    def bulk(self, operations):
        self.record("bulk", operations)
        return {"errors": False, "items": []}


class RejectingElasticsearch(_Recorder):
    """Answers as a server does that refuses a document within a request."""

    def bulk(self, operations):
        return {"errors": True, "items": [{"index": {"status": 400, "error": {"type": "mapper_parsing_exception"}}}]}


class Factory:
    """Picklable factory: ``Factory(cls, folder)()`` opens a new client."""

    def __init__(self, cls, folder: str):
        self.cls = cls
        self.folder = folder

    def __call__(self):
        return self.cls(self.folder)


def calls(folder: str) -> list[list]:
    out = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            out += [json.loads(line) for line in fh]
    return out


class FailingRedis(_Recorder):
    """A server that can't be reached."""

    def pipeline(self, transaction=True):
        raise ConnectionError("no route to host")


class RecordingDatabase(_Recorder):
    """A DB-API connection that notes its statements."""

    def cursor(self):
        return self

    def execute(self, sql, values=()):
        self.record("execute", sql, list(values))

    def executemany(self, sql, rows):
        self.record("executemany", sql, [list(row) for row in rows])

    def commit(self):
        self.record("commit")

    def rollback(self):
        self.record("rollback")
