"""Structured Streaming jobs that update Bronze, facts, KPIs and alerts as files arrive."""
