"""DataFrame-to-DataFrame building blocks used by the jobs in :mod:`encore.plans`."""
