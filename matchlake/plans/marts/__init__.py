"""Staging, intermediate and mart models that transform warehouse tables for the dashboard."""
