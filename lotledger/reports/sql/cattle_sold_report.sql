SELECT * EXCLUDE (species) FROM {{plans/sold_report}} WHERE species = 'cattle'
