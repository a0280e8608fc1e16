"""Query plans: each public function takes (spark, data_dir, ...) and returns a
lazy DataFrame built from the operators; nothing runs until an action."""
