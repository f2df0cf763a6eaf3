"""DataFrame -> DataFrame building blocks, composed by the jobs in ``meterlake.plans``."""
