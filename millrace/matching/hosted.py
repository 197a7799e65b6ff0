"""Embedders and verifiers that call hosted models through the standard `/embeddings` and `/chat/completions` APIs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from millrace.matching.embedders import model_embedder
from millrace.matching.verifiers import VERDICT_FIELDS, model_verifier
from millrace.operators.sizing import repartition_evenly
from millrace.sources.transport import HttpTransport, Request, RetryPolicy, Transport

SETTINGS_PREFIX = "millrace.models."

_VERDICT_FORMAT = {
    "type": "json_schema",
    "json_schema": {
        "name": "verdict",
        "strict": True,
        "schema": {
            "type": "object",
            "properties": {
                name: {"type": json_type} for name, json_type in VERDICT_FIELDS.items()
            },
            "required": list(VERDICT_FIELDS),
            "additionalProperties": False,
        },
    },
}


@dataclass(frozen=True)
class HostedModels:
    """Client for a hosted model service. Pass its `embed` and `verify` methods to `resolve`.

    A request that exhausts its retries fails the job, so an outage is never mistaken for "no match".
    """

    base_url: str
    embedding_model: str
    chat_model: str
    token: str = field(default="", repr=False)
    transport: Transport = field(default_factory=HttpTransport)
    policy: RetryPolicy = RetryPolicy(
        tries=6, timeout_seconds=120, also_retry=(429,), strict=True
    )
    texts_per_call: int = 64

    @classmethod
    def configured(cls, settings: Mapping[str, str]) -> HostedModels:
        """From `millrace.models.base_url`, `.embedding_model`, `.chat_model` and, optionally, `.token`."""
        required = [
            SETTINGS_PREFIX + name
            for name in ("base_url", "embedding_model", "chat_model")
        ]
        if missing := [name for name in required if name not in settings]:
            raise ValueError(f"hosted models need the settings {', '.join(missing)}")
        return cls(
            *(settings[name] for name in required),
            settings.get(f"{SETTINGS_PREFIX}token", ""),
        )

    def _post(self, path: str, payload: dict) -> dict | None:
        headers = {"Content-Type": "application/json"}
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"
        request = Request(
            f"{self.base_url.rstrip('/')}/{path}", json.dumps(payload).encode(), headers
        )
        return json.loads(self.transport.call(request, self.policy).value or "null")

    def _embed_group(self, texts: list[str]) -> list:
        vectors = [None] * len(texts)
        response = self._post(
            "embeddings", {"model": self.embedding_model, "input": texts}
        )
        for item in response["data"] if response else ():
            vectors[item["index"]] = item["embedding"]
        return vectors

    def _embed_texts(self, texts: list[str]) -> list:
        batches = [
            texts[start : start + self.texts_per_call]
            for start in range(0, len(texts), self.texts_per_call)
        ]
        return [
            vector
            for vectors in self.transport.map(self._embed_group, batches)
            for vector in vectors
        ]

    def _ask(self, prompt: str) -> str | None:
        payload = {
            "model": self.chat_model,
            "messages": [{"role": "user", "content": prompt}],
            "response_format": _VERDICT_FORMAT,
        }
        response = self._post("chat/completions", payload)
        return response["choices"][0]["message"]["content"] if response else None

    def _ask_all(self, prompts: list[str]) -> list[str | None]:
        return self.transport.map(self._ask, prompts)

    def embed(self, documents: DataFrame) -> DataFrame:
        return model_embedder(lambda: self._embed_texts)(
            repartition_evenly(documents, "id")
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        return model_verifier(lambda: self._ask_all)(pairs)
