"""The JDBC warehouse's table definitions, checked without a database: the
statements it would send are captured instead of executed."""

from __future__ import annotations

from trendmart.schemas import STAR_TABLES
from trendmart.sinks.warehouse import JdbcWarehouse


def test_create_tables_declares_types_not_null_and_keys(spark, monkeypatch):
    warehouse = JdbcWarehouse(spark, "jdbc:example://unused", {"user": "made-up-for-the-test"})
    sent = []
    monkeypatch.setattr(warehouse, "exists", lambda table: table == "video_dim")
    monkeypatch.setattr(warehouse, "_execute", sent.append)
    created = warehouse.create_tables()
    assert created == [t.name for t in STAR_TABLES if t.name != "video_dim"]
    fact = [s for s in sent if s.startswith("CREATE TABLE video_fact ")][0]
    assert "video_key BIGINT NOT NULL" in fact and "publish_time_key INTEGER NOT NULL" in fact
    assert "start_trending_date DATE NOT NULL" in fact
    assert fact.endswith("PRIMARY KEY (video_key, category_key, channel_key, publish_time_key, region_key))")
    channel = [s for s in sent if s.startswith("CREATE TABLE channel_dim ")][0]
    assert "channel_title VARCHAR(255) NOT NULL" in channel and channel.endswith("PRIMARY KEY (channel_key))")
