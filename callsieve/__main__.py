from callsieve.cli import main

raise SystemExit(main())
