"""Readers that turn raw inputs (message-queue records, text lines, JSON) into typed tables."""
