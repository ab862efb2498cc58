"""Predictive models for mart operators, trained on the cluster with Spark ML or SQL."""
