"""Build small landed feeds for tests."""

from __future__ import annotations

from millrace import schemas as S


def landed_rows(spark, rows: list[dict]):
    """A landed feed from dicts; absent keys are null, ``feed_file``/``line_no`` default."""
    out = []
    for i, r in enumerate(rows):
        rec = {k: r.get(k) for k in S.EVENT_KEYS}
        rec["feed_file"] = r.get("feed_file", "landing/dt=2026-04-30/hr=08/gw-a.jsonl")
        rec["line_no"] = r.get("line_no", i + 1)
        out.append(rec)
    return spark.createDataFrame(out, S.LANDED_FEED)


def signal(event_id, machine_id, event_ts, ingestion_ts, value, metric="vibration", sensor_id="S-1", **kw):
    return {
        "event_id": event_id,
        "source": "machine_signal",
        "machine_id": machine_id,
        "event_ts": event_ts,
        "ingestion_ts": ingestion_ts,
        "metric": metric,
        "value": None if value is None else str(value),
        "sensor_id": sensor_id,
        **kw,
    }
