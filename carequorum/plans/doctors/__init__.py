"""Doctor analyses: workload, case mix and patient referrals."""
