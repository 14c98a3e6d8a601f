"""Orchestration of pipelines that span multiple warehouse layers."""
