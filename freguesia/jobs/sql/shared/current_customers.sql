SELECT * EXCLUDE (is_newest) FROM $loadable_customers WHERE is_newest
