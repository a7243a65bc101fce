SELECT * FROM {{security_alerts}}
