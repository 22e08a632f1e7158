-- Latest loan finish and latest hold request per patron, and the later of the two.
WITH loans AS (SELECT usr, MAX(xact_finish) AS last_loan_finish FROM circulation GROUP BY usr),
     holds AS (SELECT usr, MAX(request_time) AS last_hold_request FROM hold_request GROUP BY usr)
SELECT p.id AS patron_id, l.last_loan_finish, h.last_hold_request,
       greatest(l.last_loan_finish, h.last_hold_request) AS last_activity
FROM patron p LEFT JOIN loans l ON l.usr = p.id LEFT JOIN holds h ON h.usr = p.id
