FROM recent_counts
