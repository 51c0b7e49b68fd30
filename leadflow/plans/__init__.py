"""Jobs over a folder of CRM tables: reports, lists, campaigns, opt-outs, people, insights, intake, streams."""
