"""Structured Streaming jobs that keep the merchant tables current as files arrive."""
