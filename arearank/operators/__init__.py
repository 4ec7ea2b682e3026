"""Reusable ``DataFrame -> DataFrame`` steps composed by the jobs in ``arearank.plans``."""
