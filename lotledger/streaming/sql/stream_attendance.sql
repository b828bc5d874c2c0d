WITH registrations AS (FROM {{jobs/apply_registration_changes}})
FROM {{jobs/attendance_trailing_year}}
