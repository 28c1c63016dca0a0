SELECT feed, master_id, versions FROM $job(master_conflicts)
