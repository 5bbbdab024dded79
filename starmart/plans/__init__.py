"""Table loads, reports, audits and analyses of the crime and air-quality warehouse."""
