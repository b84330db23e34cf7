SELECT Date, min(ReplacementDate) AS ReplacementDate FROM replay_dates GROUP BY Date
